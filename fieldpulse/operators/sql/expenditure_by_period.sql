-- Paid amount and payment count per programme and period, known lines only.
SELECT l.programme_name, e.reporting_period, CAST(SUM(e.amount) AS DECIMAL(28,2)) AS total_spent,
    CAST(COUNT(*) AS BIGINT) AS transactions
FROM expenditure e JOIN budget_lines l ON e.budget_line_id = l.id
GROUP BY l.programme_name, e.reporting_period
