SELECT id, account_id, date, amount, description, category,
       CAST(ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY date DESC, id ASC) AS INTEGER) AS position
FROM expenses WHERE date >= DATE '2025-12-01' AND date < DATE '2026-01-01'
