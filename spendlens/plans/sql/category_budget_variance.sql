WITH months AS (SELECT DISTINCT account_id, date_trunc('month', date)::DATE AS month FROM expenses),
series AS (
  SELECT DISTINCT e.account_id, e.category, b.amount AS monthly_budget
  FROM expenses e JOIN budgets b ON b.account_id = e.account_id AND b.category = e.category
  WHERE b.amount > 0
),
spent AS (
  SELECT account_id, category, date_trunc('month', date)::DATE AS month, sum(amount) AS spent FROM expenses GROUP BY ALL
)
SELECT s.account_id, s.category, m.month, coalesce(p.spent, 0) AS spent, s.monthly_budget,
       coalesce(p.spent, 0) - s.monthly_budget AS variance
FROM series s JOIN months m USING (account_id)
LEFT JOIN spent p ON p.account_id = s.account_id AND p.category = s.category AND p.month = m.month
