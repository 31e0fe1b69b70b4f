SELECT id, account_id, date, amount, description, category FROM expenses
WHERE date BETWEEN DATE '2025-03-15' AND DATE '2025-09-20'
