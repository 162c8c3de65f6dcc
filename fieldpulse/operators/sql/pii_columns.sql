-- Columns whose normalised name holds a personal-data keyword, with the library's advice text.
WITH c AS (
    SELECT table_name, column_name, replace(replace(lower(column_name), ' ', '_'), '-', '_') AS nn
    FROM information_schema.columns WHERE table_name IN ('indicator_obs', 'budget_lines', 'expenditure', 'three_w', 'logframes', 'logframe_entries', 'app_users', 'user_roles', 'logins', 'audit_logs', 'survey_submissions', 'catalog_packages')
), k AS (SELECT table_name, column_name, CASE WHEN contains(nn, 'name') THEN 'name' WHEN contains(nn, 'names') THEN 'names' WHEN contains(nn, 'firstname') THEN 'firstname' WHEN contains(nn, 'lastname') THEN 'lastname' WHEN contains(nn, 'surname') THEN 'surname' WHEN contains(nn, 'id') THEN 'id' WHEN contains(nn, 'national_id') THEN 'national_id' WHEN contains(nn, 'passport') THEN 'passport' WHEN contains(nn, 'beneficiary_id') THEN 'beneficiary_id' WHEN contains(nn, 'phone') THEN 'phone' WHEN contains(nn, 'mobile') THEN 'mobile' WHEN contains(nn, 'telephone') THEN 'telephone' WHEN contains(nn, 'contact') THEN 'contact' WHEN contains(nn, 'email') THEN 'email' WHEN contains(nn, 'address') THEN 'address' WHEN contains(nn, 'location') THEN 'location' WHEN contains(nn, 'gps') THEN 'gps' WHEN contains(nn, 'coordinates') THEN 'coordinates' WHEN contains(nn, 'lat') THEN 'lat' WHEN contains(nn, 'lon') THEN 'lon' WHEN contains(nn, 'latitude') THEN 'latitude' WHEN contains(nn, 'longitude') THEN 'longitude' WHEN contains(nn, 'age') THEN 'age' WHEN contains(nn, 'dob') THEN 'dob' WHEN contains(nn, 'date_of_birth') THEN 'date_of_birth' WHEN contains(nn, 'birthdate') THEN 'birthdate' WHEN contains(nn, 'gender') THEN 'gender' WHEN contains(nn, 'sex') THEN 'sex' WHEN contains(nn, 'ethnicity') THEN 'ethnicity' WHEN contains(nn, 'religion') THEN 'religion' WHEN contains(nn, 'nationality') THEN 'nationality' WHEN contains(nn, 'income') THEN 'income' WHEN contains(nn, 'salary') THEN 'salary' WHEN contains(nn, 'bank') THEN 'bank' WHEN contains(nn, 'financial') THEN 'financial' WHEN contains(nn, 'health') THEN 'health' WHEN contains(nn, 'medical') THEN 'medical' WHEN contains(nn, 'diagnosis') THEN 'diagnosis' WHEN contains(nn, 'disability') THEN 'disability' WHEN contains(nn, 'refugee') THEN 'refugee' WHEN contains(nn, 'idp') THEN 'idp' WHEN contains(nn, 'asylum') THEN 'asylum' WHEN contains(nn, 'status') THEN 'status' WHEN contains(nn, 'village') THEN 'village' WHEN contains(nn, 'household') THEN 'household' WHEN contains(nn, 'hh_id') THEN 'hh_id' WHEN contains(nn, 'camp') THEN 'camp' END AS kw FROM c)
SELECT table_name, column_name, matched_keyword, risk_level, CASE risk_level WHEN 'High' THEN 'Remove, pseudonymise or encrypt this column before sharing; restrict access to named staff.' WHEN 'Medium' THEN 'Share only aggregated or masked values; check that this column is needed.' ELSE 'Keep under standard access control and review before external release.' END AS recommendation FROM (SELECT table_name, column_name, kw AS matched_keyword, CASE WHEN kw IN ('national_id', 'passport', 'phone', 'mobile', 'email', 'gps', 'coordinates', 'lat', 'lon', 'health', 'medical', 'diagnosis', 'income', 'bank', 'refugee', 'asylum', 'religion', 'ethnicity') THEN 'High' WHEN kw IN ('name', 'names', 'firstname', 'lastname', 'surname', 'address', 'village', 'household', 'hh_id', 'camp', 'age', 'dob', 'date_of_birth', 'disability', 'status') THEN 'Medium' ELSE 'Low' END AS risk_level FROM k WHERE kw IS NOT NULL)
