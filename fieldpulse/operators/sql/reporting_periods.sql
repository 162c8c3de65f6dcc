-- Distinct non-empty reporting periods, descending.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY reporting_period COLLATE "C" DESC) AS INTEGER) AS position, reporting_period
FROM (SELECT DISTINCT reporting_period FROM three_w WHERE reporting_period IS NOT NULL AND reporting_period <> '')
