WITH spent AS (
  SELECT account_id, date_trunc('month', date)::DATE AS month, category, sum(amount)::DOUBLE AS amount
  FROM expenses WHERE date <= DATE '2025-12-31' GROUP BY ALL
), shares AS (
  SELECT account_id, month, category, amount / sum(amount) OVER (PARTITION BY account_id, month) AS share,
         dense_rank() OVER (PARTITION BY account_id ORDER BY month DESC) - 1 AS back
  FROM spent
), ends AS (
  SELECT account_id, least(max(back), 12) AS apart FROM shares GROUP BY account_id HAVING max(back) > 0
), mixes AS (
  SELECT s.account_id, e.apart, s.category, max(month) FILTER (back = 0) AS m0, max(month) FILTER (back > 0) AS m1,
         coalesce(sum(share) FILTER (back = 0), 0) + 1e-12 AS p, coalesce(sum(share) FILTER (back > 0), 0) + 1e-12 AS q
  FROM shares s JOIN ends e ON e.account_id = s.account_id AND s.back IN (0, e.apart)
  GROUP BY s.account_id, e.apart, s.category
), scaled AS (
  SELECT *, p / sum(p) OVER (PARTITION BY account_id) AS pn, q / sum(q) OVER (PARTITION BY account_id) AS qn FROM mixes
), distance AS (
  SELECT account_id, max(m0) AS current_month, max(m1) AS compared_month, max(apart)::INT AS months_apart,
         sqrt(greatest(0, sum(pn * ln(2 * pn / (pn + qn)) + qn * ln(2 * qn / (pn + qn))) / 2)) AS js
  FROM scaled GROUP BY account_id
)
SELECT *, CASE WHEN js > 0.3 THEN 'High' WHEN js > 0.1 THEN 'Moderate' ELSE 'Low' END AS level FROM distance
