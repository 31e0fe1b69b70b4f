SELECT account_id, category, amount FROM budgets WHERE account_id IN (SELECT account_id FROM accounts)
