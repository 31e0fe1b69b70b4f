SELECT a.account_id, p.account_id IS NOT NULL AS found, p.name, p.gender, p.date_of_birth
FROM accounts a LEFT JOIN profiles p USING (account_id)
