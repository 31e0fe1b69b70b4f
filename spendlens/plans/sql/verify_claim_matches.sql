WITH v AS (
  SELECT DISTINCT ON (event_id) event_id, phone, claimed_dob FROM attempts WHERE route = 'verify'
), c AS (
  SELECT *,
         CASE WHEN regexp_full_match(claimed_dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?', 's')
              THEN TRY_CAST(try_strptime(substr(claimed_dob, 1, 10), '%Y-%m-%d') AS DATE) END AS dob,
         length(replace(CAST(phone AS VARCHAR), '-', '')) AS digits
  FROM v
)
SELECT event_id, phone, claimed_dob,
       CASE WHEN phone IS NULL OR digits < 10 OR digits > 15 OR dob IS NULL THEN 'invalid'
            WHEN EXISTS (SELECT 1 FROM profiles p WHERE p.account_id = c.phone AND p.date_of_birth = c.dob) THEN 'matched'
            ELSE 'no_match' END AS outcome
FROM c
