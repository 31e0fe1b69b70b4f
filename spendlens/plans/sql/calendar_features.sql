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
)
SELECT account_id, month, category, amount,
       CAST(date_diff('month', MIN(month) OVER (PARTITION BY account_id), month) AS INTEGER) AS month_index,
       CAST(month(month) AS INTEGER) AS month_of_year,
       CAST(day(last_day(month)) AS INTEGER) AS days_in_month,
       amount / day(last_day(month)) AS avg_daily_spend
FROM panel2
