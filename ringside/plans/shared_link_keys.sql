-- uses: processed_events_velmora, processed_events_brasswing, processed_events_tidewater
-- Left-side linkage keys derived from two or more distinct event names.
WITH v AS (SELECT DISTINCT event, date, replace(event, 'VEL:', 'Velmora Championship:') AS e1 FROM processed_events_velmora),
b AS (SELECT DISTINCT event FROM processed_events_brasswing),
t AS (SELECT DISTINCT event FROM processed_events_tidewater),
k AS (
  SELECT 'VEL' AS promotion, 1 AS rule, e1 AS link_key, event FROM v
  UNION ALL SELECT 'VEL', 2, split_part(event, ':', 1), event FROM v
  UNION ALL SELECT 'VEL', 3, lower(trim(split_part(e1, ':', -1), ' ')), event FROM v
  UNION ALL SELECT 'VEL', 4, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(e1, '\bI\b', '1', 'g'), '\bII\b', '2', 'g'), '\bIII\b', '3', 'g'), '\bIV\b', '4', 'g'), '\bV\b', '5', 'g'), '\bVI\b', '6', 'g'), '\bVII\b', '7', 'g'), '\bVIII\b', '8', 'g'), '\bIX\b', '9', 'g'), '\bX\b', '10', 'g'), event FROM v
  UNION ALL SELECT 'VEL', 5, (CASE WHEN starts_with(e1, 'VEL Hero Series') THEN 'VEL Hero Series' ELSE '' END) || ' ' || strftime(date, '%B'), event
    FROM v WHERE contains(e1, 'Hero Series')
  UNION ALL SELECT 'BRW', 1, event, event FROM b
  UNION ALL SELECT 'BRW', 2, 'Brasswing ' || split_part(event, '/', -1), event FROM b
  UNION ALL SELECT 'BRW', 3, split_part(event, ':', 1), event FROM b
  UNION ALL SELECT 'BRW', 4, event, event FROM b
  UNION ALL SELECT 'TDW', 1, event, event FROM t
  UNION ALL SELECT 'TDW', 2, replace(event, ':', ''), event FROM t
  UNION ALL SELECT 'TDW', 3, replace(event, ':', ''), event FROM t
  UNION ALL SELECT 'TDW', 4, split_part(event, ':', 1), event FROM t
)
SELECT promotion, rule::INT AS rule, link_key, count(DISTINCT event)::BIGINT AS events
FROM k WHERE link_key IS NOT NULL GROUP BY promotion, rule, link_key HAVING count(DISTINCT event) >= 2
