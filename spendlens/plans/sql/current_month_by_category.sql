SELECT account_id, category, CAST(SUM(amount) AS DECIMAL(20,2)) AS total FROM expenses
WHERE date >= DATE '2025-12-01' AND date < DATE '2026-01-01' GROUP BY 1, 2
