-- Per programme: budget, spent, remaining, utilisation and line counts.
WITH spend AS (
    SELECT budget_line_id, SUM(amount) AS spent FROM expenditure WHERE budget_line_id IS NOT NULL GROUP BY budget_line_id
), tracked AS (
    SELECT l.id, l.programme_name, l.donor, l.budget_line, l.category, l.currency, l.total_budget,
        CAST(COALESCE(s.spent, 0) AS DECIMAL(18,2)) AS spent
    FROM budget_lines l LEFT JOIN spend s ON s.budget_line_id = l.id
), lines AS (
    SELECT *, CAST(total_budget - spent AS DECIMAL(18,2)) AS variance,
        CASE WHEN total_budget > 0 THEN CASE WHEN abs((CAST(spent AS DOUBLE) / CAST(total_budget AS DOUBLE) * 100) * 10 - round_even((CAST(spent AS DOUBLE) / CAST(total_budget AS DOUBLE) * 100) * 10, 0)) = 0.5 AND ((CAST(spent AS DOUBLE) / CAST(total_budget AS DOUBLE) * 100) * 2 - ((CAST(spent AS DOUBLE) / CAST(total_budget AS DOUBLE) * 100) * 10 - (CAST(spent AS DOUBLE) / CAST(total_budget AS DOUBLE) * 100) * 8)) <> 0 THEN ((CAST(spent AS DOUBLE) / CAST(total_budget AS DOUBLE) * 100) * 10 + sign((CAST(spent AS DOUBLE) / CAST(total_budget AS DOUBLE) * 100) * 2 - ((CAST(spent AS DOUBLE) / CAST(total_budget AS DOUBLE) * 100) * 10 - (CAST(spent AS DOUBLE) / CAST(total_budget AS DOUBLE) * 100) * 8)) * 0.5) / 10 ELSE round_even((CAST(spent AS DOUBLE) / CAST(total_budget AS DOUBLE) * 100) * 10, 0) / 10 END ELSE 0.0 END AS utilisation_pct
    FROM tracked
), k AS (
    SELECT programme_name, CAST(SUM(total_budget) AS DECIMAL(28,2)) AS total_budget, CAST(SUM(spent) AS DECIMAL(28,2)) AS total_spent,
        CAST(COUNT(*) FILTER (WHERE utilisation_pct > 100) AS BIGINT) AS over_budget_lines,
        CAST(COUNT(*) FILTER (WHERE utilisation_pct < 40) AS BIGINT) AS under_spent_lines
    FROM lines GROUP BY programme_name
)
SELECT programme_name, total_budget, total_spent, CAST(total_budget - total_spent AS DECIMAL(28,2)) AS total_remaining,
    CASE WHEN total_budget > 0 THEN round_even((CAST(total_spent AS DOUBLE) / CAST(total_budget AS DOUBLE) * 100) * 10, 0) / 10 ELSE 0.0 END AS overall_utilisation,
    over_budget_lines, under_spent_lines
FROM k
