WITH running AS (
  SELECT e.account_id, e.category, date_trunc('month', e.date)::DATE AS month, e.id, e.date, e.amount, b.amount AS budget,
         sum(e.amount) OVER (PARTITION BY e.account_id, e.category, date_trunc('month', e.date) ORDER BY e.date, e.id
                             ROWS UNBOUNDED PRECEDING) AS upto,
         sum(e.amount) OVER (PARTITION BY e.account_id, e.category, date_trunc('month', e.date)) AS total
  FROM expenses e
  JOIN (SELECT DISTINCT account_id, category, amount FROM budgets WHERE amount IS NOT NULL) b
    ON b.account_id = e.account_id AND b.category = e.category
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, category, month ORDER BY date, id) AS place
  FROM running WHERE upto > budget
)
SELECT account_id, category, month, id AS expense_id, date, budget, upto - amount AS spent_before, upto AS spent_after, total AS month_spent
FROM ranked WHERE place = 1
