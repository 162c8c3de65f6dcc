-- Distinct programme names in ascending code-point order.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY programme_name COLLATE "C") AS INTEGER) AS position, programme_name
FROM (SELECT DISTINCT programme_name FROM budget_lines)
