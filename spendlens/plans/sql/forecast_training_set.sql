WITH cells AS (
  SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month, category, CAST(SUM(amount) AS DOUBLE) AS amount
  FROM expenses GROUP BY 1, 2, 3
), f AS (
  SELECT *, COALESCE(LAG(amount, 1) OVER w, 0.0) AS lag_1, COALESCE(LAG(amount, 2) OVER w, 0.0) AS lag_2,
         COALESCE(LAG(amount, 3) OVER w, 0.0) AS lag_3,
         COALESCE(STDDEV_SAMP(amount) OVER (PARTITION BY account_id, category ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 0.0) AS volatility_3m,
         ROW_NUMBER() OVER w AS idx, COUNT(*) OVER (PARTITION BY account_id, category) AS cells,
         MAX(month) OVER (PARTITION BY account_id) AS last_month
  FROM cells WINDOW w AS (PARTITION BY account_id, category ORDER BY month)
), b AS (
  SELECT account_id, category, CAST(MAX(amount) AS DOUBLE) AS budget FROM budgets GROUP BY 1, 2
), ts AS (
  SELECT f.account_id, f.category, f.month, f.amount, f.lag_1, f.lag_2, f.lag_3, f.volatility_3m,
         CAST(month(f.month) AS INTEGER) AS month_of_year,
         CASE WHEN b.budget > 0 THEN f.lag_1 / b.budget ELSE 0.0 END AS budget_ratio,
         f.idx <= floor(f.cells * 0.8) AS is_train
  FROM f LEFT JOIN b ON b.account_id = f.account_id AND b.category = f.category WHERE f.cells >= 6
)
SELECT * FROM ts
