SELECT DISTINCT account_id, category AS value FROM expenses
