-- Per programme and category: budget, spent, utilisation and share of spend.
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
), cat AS (
    SELECT programme_name, category, CAST(SUM(total_budget) AS DECIMAL(28,2)) AS total_budget,
        CAST(SUM(spent) AS DECIMAL(28,2)) AS total_spent
    FROM lines GROUP BY programme_name, category
), prog AS (SELECT programme_name, SUM(total_spent) AS programme_spent FROM cat GROUP BY programme_name)
SELECT c.programme_name, c.category, c.total_budget, c.total_spent,
    CASE WHEN c.total_budget <> 0 THEN round_even((CAST(c.total_spent AS DOUBLE) / CAST(c.total_budget AS DOUBLE) * 100) * 10, 0) / 10 END AS utilisation,
    CASE WHEN p.programme_spent <> 0 THEN CAST(c.total_spent AS DOUBLE) / CAST(p.programme_spent AS DOUBLE) END AS share_of_spend
FROM cat c JOIN prog p USING (programme_name) WHERE c.category IS NOT NULL
