-- Service score per file with rows before and after duplicate removal.
WITH rows AS (SELECT DISTINCT obs_id, source_file, indicator_code, indicator_name, sector, target, achieved, reporting_period, location, notes, data_source FROM indicator_obs),
stats AS (
    SELECT source_file, CAST(COUNT(*) AS BIGINT) AS n, CAST(SUM(CAST((indicator_code IS NULL OR indicator_code IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AS INTEGER) + CAST((indicator_name IS NULL OR indicator_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AS INTEGER) + CAST((sector IS NULL OR sector IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AS INTEGER) + CAST((target IS NULL OR target IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AS INTEGER) + CAST((achieved IS NULL OR achieved IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AS INTEGER) + CAST((reporting_period IS NULL OR reporting_period IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AS INTEGER) + CAST((location IS NULL OR location IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AS INTEGER) + CAST((notes IS NULL OR notes IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AS INTEGER) + CAST((data_source IS NULL OR data_source IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AS INTEGER)) AS BIGINT) AS m,
        (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT CASE WHEN NOT (indicator_code IS NULL OR indicator_code IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) THEN indicator_code END AS indicator_code, CASE WHEN NOT (indicator_name IS NULL OR indicator_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) THEN indicator_name END AS indicator_name, CASE WHEN NOT (sector IS NULL OR sector IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) THEN sector END AS sector, CASE WHEN NOT (target IS NULL OR target IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) THEN target END AS target, CASE WHEN NOT (achieved IS NULL OR achieved IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) THEN achieved END AS achieved, CASE WHEN NOT (reporting_period IS NULL OR reporting_period IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) THEN reporting_period END AS reporting_period, CASE WHEN NOT (location IS NULL OR location IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) THEN location END AS location, CASE WHEN NOT (notes IS NULL OR notes IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) THEN notes END AS notes, CASE WHEN NOT (data_source IS NULL OR data_source IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) THEN data_source END AS data_source FROM rows r2 WHERE r2.source_file = rows.source_file)) AS distinct_rows
    FROM rows GROUP BY source_file
), s AS (SELECT *, n - distinct_rows AS d, 9 AS c FROM stats), svc AS (
    SELECT source_file, n AS rows_before, distinct_rows AS rows_after, 1 - m / (n * 9) AS completeness, 1 - d / n AS uniqueness,
        least(greatest(((1 - m / (n * 9)) + (1 - d / n)) / 2, 0.0), 1.0) AS raw
    FROM s
), scored AS (
    SELECT *, CASE WHEN abs((raw) * 1000 - round_even((raw) * 1000, 0)) = 0.5 AND ((((raw) * 1000 - (raw) * 1024) + (raw) * 16) + (raw) * 8) <> 0 THEN ((raw) * 1000 - sign((((raw) * 1000 - (raw) * 1024) + (raw) * 16) + (raw) * 8) * 0.5) / 1000 ELSE round_even((raw) * 1000, 0) / 1000 END AS quality_score,
        CASE WHEN raw >= 0.9 THEN 'A' WHEN raw >= 0.8 THEN 'B' WHEN raw >= 0.7 THEN 'C' WHEN raw >= 0.6 THEN 'D' ELSE 'F' END AS quality_grade
    FROM svc
)
SELECT source_file, rows_before, rows_after, completeness, uniqueness, quality_score, quality_grade FROM scored
