-- Spend per budget line and month with the running total, months without payments included.
WITH dated AS (
    SELECT budget_line_id AS id, amount, CAST(date_trunc('month', CASE
        WHEN regexp_full_match(regexp_replace(expenditure_date, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(regexp_replace(expenditure_date, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '%Y-%m-%d')
        WHEN regexp_full_match(regexp_replace(expenditure_date, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(regexp_replace(expenditure_date, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '%d/%m/%Y') END) AS DATE) AS m
    FROM expenditure
), paid AS (SELECT id, m, SUM(amount) AS s FROM dated WHERE id IS NOT NULL AND m IS NOT NULL GROUP BY ALL),
series AS (SELECT id, unnest(generate_series(MIN(m), MAX(m), INTERVAL 1 MONTH)) AS m FROM paid GROUP BY id),
filled AS (
    SELECT id, m, CAST(COALESCE(s, 0) AS DECIMAL(28,2)) AS spent FROM series LEFT JOIN paid USING (id, m)
), summed AS (SELECT *, CAST(SUM(spent) OVER (PARTITION BY id ORDER BY m) AS DECIMAL(28,2)) AS cumulative_spent FROM filled),
x AS (
    SELECT id, strftime(m, '%Y-%m') AS month, programme_name, total_budget, spent, cumulative_spent,
        CASE WHEN total_budget > 0 THEN CAST(cumulative_spent AS DOUBLE) / CAST(total_budget AS DOUBLE) * 100 END AS p
    FROM summed JOIN budget_lines USING (id)
)
SELECT id, month, programme_name, total_budget, spent, cumulative_spent,
    CASE WHEN p IS NULL THEN 0.0
         WHEN abs(p * 10 - round_even(p * 10, 0)) = 0.5 AND (p * 2 - (p * 10 - p * 8)) <> 0 THEN (p * 10 + sign(p * 2 - (p * 10 - p * 8)) * 0.5) / 10
         ELSE round_even(p * 10, 0) / 10 END AS burn_pct
FROM x
