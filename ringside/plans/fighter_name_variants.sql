-- Name keys (white space and case folded) spelled more than one way.
WITH n AS (
  SELECT winner AS raw FROM fight_rows WHERE winner IS NOT NULL
  UNION ALL SELECT loser FROM fight_rows WHERE loser IS NOT NULL
), k AS (
  SELECT lower(regexp_replace(regexp_replace(raw, '[\s' || chr(160) || ']+', ' ', 'g'), '^ | $', '', 'g')) AS name_key, raw FROM n
)
SELECT name_key, count(DISTINCT raw)::BIGINT AS spellings, count(*)::BIGINT AS occurrences
FROM k WHERE name_key <> '' GROUP BY name_key HAVING count(DISTINCT raw) >= 2
