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
), nm AS (
  SELECT f.account_id, f.category, CAST(f.last_month + INTERVAL 1 MONTH AS DATE) AS target_month,
         f.amount AS lag_1, f.lag_1 AS lag_2, f.lag_2 AS lag_3, f.volatility_3m,
         CAST(month(f.last_month + INTERVAL 1 MONTH) AS INTEGER) AS month_of_year,
         CASE WHEN b.budget > 0 THEN f.amount / b.budget ELSE 0.0 END AS budget_ratio
  FROM f LEFT JOIN b ON b.account_id = f.account_id AND b.category = f.category
  WHERE f.cells >= 6 AND f.idx = f.cells
), preds AS (
  SELECT account_id, category, 'last' AS model, amount, lag_1 AS prediction FROM ts WHERE NOT is_train
  UNION ALL
  SELECT account_id, category, 'mean3', amount, (lag_1 + lag_2 + lag_3) / 3 FROM ts WHERE NOT is_train
), r2 AS (
  SELECT account_id, category, model,
         CASE WHEN var_pop(amount) * COUNT(*) = 0 THEN CASE WHEN SUM((amount - prediction) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
              ELSE 1 - SUM((amount - prediction) ^ 2) / (var_pop(amount) * COUNT(*)) END AS r2
  FROM preds GROUP BY 1, 2, 3
), best AS (
  SELECT * FROM r2 QUALIFY ROW_NUMBER() OVER (PARTITION BY account_id, category ORDER BY r2 DESC, CASE model WHEN 'last' THEN 1 ELSE 2 END) = 1
), p AS (
  SELECT nm.account_id, nm.category, nm.target_month, best.model,
         CASE WHEN best.model = 'last' THEN nm.lag_1 ELSE (nm.lag_1 + nm.lag_2 + nm.lag_3) / 3 END AS predicted_amount
  FROM nm JOIN best USING (account_id, category)
), h AS (
  SELECT account_id, category, AVG(amount) AS history_mean FROM cells GROUP BY 1, 2
)
SELECT p.account_id, p.category, p.target_month, p.model, p.predicted_amount,
       greatest(0.0, p.predicted_amount - 0.2 * abs(p.predicted_amount)) AS confidence_low,
       p.predicted_amount + 0.2 * abs(p.predicted_amount) AS confidence_high,
       COALESCE(h.history_mean, 0.0) AS history_mean
FROM p LEFT JOIN h USING (account_id, category)
