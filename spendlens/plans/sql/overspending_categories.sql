WITH cells AS (
  SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month, category,
         SUM(amount) AS amt, COUNT(*) AS n, SUM(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END) AS wk
  FROM expenses GROUP BY 1, 2, 3
), panel AS (
  SELECT account_id, month, category, CAST(amt AS DOUBLE) AS amount,
         CAST(SUM(amt) OVER (PARTITION BY account_id, month) AS DOUBLE) AS month_total,
         wk / n AS weekend_ratio
  FROM cells
), panel2 AS (
  SELECT *, CASE WHEN month_total = 0 THEN 0.0 ELSE amount / month_total END AS pct_share FROM panel
), months AS (
  SELECT account_id, COUNT(DISTINCT month) AS n_months FROM cells GROUP BY 1
), spent AS (
  SELECT account_id, category, SUM(amt) AS total, COUNT(*) AS n_cells FROM cells GROUP BY 1, 2
), b AS (
  SELECT account_id, category, COALESCE(MAX(amount), 0) AS budget FROM budgets GROUP BY 1, 2
), bm AS (
  SELECT s.account_id, s.category, CAST(s.total AS DOUBLE) AS total_spent,
         CAST(s.total AS DOUBLE) / s.n_cells AS avg_monthly_spent,
         CAST(b.budget AS DOUBLE) AS monthly_budget,
         CAST(b.budget AS DOUBLE) * m.n_months AS period_budget
  FROM spent s JOIN months m USING (account_id)
  LEFT JOIN b ON b.account_id = s.account_id AND b.category = s.category
), bm2 AS (
  SELECT *, CASE WHEN period_budget > 0 THEN total_spent / period_budget ELSE 0.0 END AS budget_ratio FROM bm
)
SELECT account_id, category, total_spent, period_budget, budget_ratio FROM bm2 WHERE budget_ratio > 1
