SELECT account_id,
  MAX(CASE WHEN category = 'Clothing' THEN amount END) AS clothing,
  MAX(CASE WHEN category = 'Entertainment' THEN amount END) AS entertainment,
  MAX(CASE WHEN category = 'Food' THEN amount END) AS food,
  MAX(CASE WHEN category = 'Housing' THEN amount END) AS housing,
  MAX(CASE WHEN category = 'Investment' THEN amount END) AS investment,
  MAX(CASE WHEN category = 'Medical' THEN amount END) AS medical,
  MAX(CASE WHEN category = 'Other' THEN amount END) AS other,
  MAX(CASE WHEN category = 'Transportation' THEN amount END) AS transportation,
  MAX(CASE WHEN category = 'Utilities' THEN amount END) AS utilities
FROM budgets GROUP BY account_id
