WITH spend AS (
  SELECT account_id, category, SUM(amount) AS spent FROM expenses
  WHERE date >= DATE '2025-12-01' AND date < DATE '2026-01-01' GROUP BY 1, 2
), b AS (
  SELECT account_id, category, MAX(amount) AS budget FROM budgets WHERE amount IS NOT NULL GROUP BY 1, 2
)
SELECT COALESCE(s.account_id, b.account_id) AS account_id, COALESCE(s.category, b.category) AS category,
       CAST(COALESCE(s.spent, 0) AS DECIMAL(20,2)) AS spent, b.budget,
       CAST(b.budget - COALESCE(s.spent, 0) AS DECIMAL(21,2)) AS remaining,
       COALESCE(COALESCE(s.spent, 0) > b.budget, false) AS over
FROM spend s FULL OUTER JOIN b ON s.account_id = b.account_id AND s.category = b.category
