WITH c AS (
  SELECT account_id, trim(lower(description), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS t FROM expenses
  WHERE date BETWEEN DATE '2025-03-15' AND DATE '2025-09-20'
), v AS (SELECT DISTINCT account_id, CASE WHEN contains(t, 'lunch') THEN 'meal' WHEN contains(t, 'dinner') THEN 'meal'
              WHEN contains(t, 'breakfast') THEN 'meal' WHEN contains(t, 'snack') THEN 'meal'
              WHEN contains(t, 'milk') THEN 'dairy' WHEN contains(t, 'curd') THEN 'dairy'
              WHEN contains(t, 'yogurt') THEN 'dairy' WHEN contains(t, 'fastag') THEN 'toll'
              WHEN contains(t, 'bike service') THEN 'vehicle_service' WHEN contains(t, 'car service') THEN 'vehicle_service'
              WHEN contains(t, 'laptop') THEN 'electronics' WHEN contains(t, 'gift') THEN 'gift'
              WHEN contains(t, 'gift wrap') THEN 'gift' ELSE t END AS concept FROM c)
SELECT account_id, concept FROM v QUALIFY COUNT(*) OVER (PARTITION BY account_id) >= 2
