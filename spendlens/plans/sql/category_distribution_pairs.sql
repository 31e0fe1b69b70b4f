WITH cells AS (
  SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month, category, SUM(amount) AS amt
  FROM expenses WHERE date <= DATE '2025-12-31' GROUP BY 1, 2, 3
), shares AS (
  SELECT *, CAST(amt AS DOUBLE) / CAST(SUM(amt) OVER (PARTITION BY account_id, month) AS DOUBLE) AS share FROM cells
), months AS (
  SELECT account_id, month, LAG(month) OVER (PARTITION BY account_id ORDER BY month) AS prev
  FROM (SELECT DISTINCT account_id, month FROM cells)
), pairs0 AS (
  SELECT m.account_id, m.month AS current_month, m.prev AS previous_month, s.category, s.share AS p, 0.0 AS q, 1 AS in_current
  FROM months m JOIN shares s ON s.account_id = m.account_id AND s.month = m.month WHERE m.prev IS NOT NULL
  UNION ALL
  SELECT m.account_id, m.month, m.prev, s.category, 0.0, s.share, 0
  FROM months m JOIN shares s ON s.account_id = m.account_id AND s.month = m.prev WHERE m.prev IS NOT NULL
), pairs AS (
  SELECT account_id, current_month, previous_month, category, SUM(p) AS p, SUM(q) AS q, MAX(in_current) AS in_current
  FROM pairs0 GROUP BY 1, 2, 3, 4
)
SELECT account_id, current_month, previous_month, category, p, q FROM pairs
