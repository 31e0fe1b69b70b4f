SELECT DISTINCT account_id, category FROM budgets
