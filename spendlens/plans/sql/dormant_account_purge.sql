WITH d AS (
  SELECT DISTINCT account_id FROM accounts WHERE account_id NOT IN (SELECT account_id FROM expenses)
)
SELECT d.account_id,
       (SELECT COUNT(*) FROM budgets b WHERE b.account_id = d.account_id) AS budget_rows,
       EXISTS (SELECT 1 FROM profiles p WHERE p.account_id = d.account_id) AS had_profile
FROM d
