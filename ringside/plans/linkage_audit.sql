-- uses: processed_events_velmora, processed_results_velmora, processed_events_brasswing, processed_results_brasswing, processed_events_tidewater, processed_results_tidewater
-- Matched, event-only and result-only names with the lowest rule.
WITH 
vel_e AS (SELECT DISTINCT event, date, replace(event, 'VEL:', 'Velmora Championship:') AS e1 FROM processed_events_velmora),
vel_r AS (
  SELECT DISTINCT event_name,
    replace(event_name, 'Road to VEL:', 'Road to Velmora Championship:') AS r1,
    replace(replace(replace(event_name, 'Road to VEL:', 'Road to Velmora Championship:'),
        'Velmora Season Opener', 'VEL 1: First Light'),
        'Road to Velmora Championship: Night of Rivals 17', 'Road to VEL 8: Night of Rivals') AS r2
  FROM processed_results_velmora WHERE event_name IS NOT NULL
),
vel_p14 AS (
  SELECT e.event, e.date, r.event_name, 1 AS rule FROM vel_e e JOIN vel_r r ON e.e1 = r.r2
  UNION ALL SELECT e.event, e.date, r.event_name, 2 FROM vel_e e JOIN vel_r r ON split_part(e.event, ':', 1) = r.r2
  UNION ALL SELECT e.event, e.date, r.event_name, 3 FROM vel_e e JOIN vel_r r
    ON lower(trim(split_part(e.e1, ':', -1), ' ')) = lower(trim(split_part(r.r1, ':', -1), ' '))
  UNION ALL SELECT e.event, e.date, r.event_name, 4 FROM vel_e e JOIN vel_r r ON regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(e.e1, '\bI\b', '1', 'g'), '\bII\b', '2', 'g'), '\bIII\b', '3', 'g'), '\bIV\b', '4', 'g'), '\bV\b', '5', 'g'), '\bVI\b', '6', 'g'), '\bVII\b', '7', 'g'), '\bVIII\b', '8', 'g'), '\bIX\b', '9', 'g'), '\bX\b', '10', 'g') = r.r2
),
vel_p AS (
  SELECT * FROM vel_p14
  UNION ALL
  SELECT e.event, e.date, r.event_name, 5 FROM vel_e e JOIN vel_r r
    ON contains(e.e1, 'Hero Series')
    AND r.r2 = (CASE WHEN starts_with(e.e1, 'VEL Hero Series') THEN 'VEL Hero Series' ELSE '' END) || ' ' || strftime(e.date, '%B')
  WHERE NOT EXISTS (SELECT 1 FROM vel_p14 q WHERE q.event = e.event AND q.date IS NOT DISTINCT FROM e.date)
),
brw_e AS (SELECT DISTINCT event FROM processed_events_brasswing),
brw_r AS (SELECT DISTINCT event_name FROM processed_results_brasswing WHERE event_name IS NOT NULL),
brw_p AS (
  SELECT e.event, r.event_name, 1 AS rule FROM brw_e e JOIN brw_r r ON e.event = r.event_name
  UNION ALL SELECT e.event, r.event_name, 2 FROM brw_e e JOIN brw_r r ON 'Brasswing ' || split_part(e.event, '/', -1) = split_part(r.event_name, '/', -1)
  UNION ALL SELECT e.event, r.event_name, 3 FROM brw_e e JOIN brw_r r ON split_part(e.event, ':', 1) = r.event_name
  UNION ALL SELECT e.event, r.event_name, 4 FROM brw_e e JOIN brw_r r ON e.event = split_part(r.event_name, '/', 1)
),
tdw_e AS (SELECT DISTINCT event FROM processed_events_tidewater),
tdw_r AS (SELECT DISTINCT event_name FROM processed_results_tidewater WHERE event_name IS NOT NULL),
tdw_p AS (
  SELECT e.event, r.event_name, 1 AS rule FROM tdw_e e JOIN tdw_r r ON e.event = r.event_name
  UNION ALL SELECT e.event, r.event_name, 2 FROM tdw_e e JOIN tdw_r r ON replace(e.event, ':', '') = r.event_name
  UNION ALL SELECT e.event, r.event_name, 3 FROM tdw_e e JOIN tdw_r r ON replace(e.event, ':', '') = replace(r.event_name, ':', '')
  UNION ALL SELECT e.event, r.event_name, 4 FROM tdw_e e JOIN tdw_r r ON split_part(e.event, ':', 1) = replace(r.event_name, ':', '')
)
SELECT 'VEL' AS promotion, event, event_name, 'matched' AS status, min(rule)::INT AS rule FROM vel_p GROUP BY event, event_name
UNION ALL
SELECT DISTINCT 'VEL', event, NULL, 'event_only', NULL::INT FROM vel_e WHERE event NOT IN (SELECT event FROM vel_p)
UNION ALL
SELECT DISTINCT 'VEL', NULL, event_name, 'result_only', NULL::INT FROM vel_r WHERE event_name NOT IN (SELECT event_name FROM vel_p)
UNION ALL
SELECT 'BRW' AS promotion, event, event_name, 'matched' AS status, min(rule)::INT AS rule FROM brw_p GROUP BY event, event_name
UNION ALL
SELECT DISTINCT 'BRW', event, NULL, 'event_only', NULL::INT FROM brw_e WHERE event NOT IN (SELECT event FROM brw_p)
UNION ALL
SELECT DISTINCT 'BRW', NULL, event_name, 'result_only', NULL::INT FROM brw_r WHERE event_name NOT IN (SELECT event_name FROM brw_p)
UNION ALL
SELECT 'TDW' AS promotion, event, event_name, 'matched' AS status, min(rule)::INT AS rule FROM tdw_p GROUP BY event, event_name
UNION ALL
SELECT DISTINCT 'TDW', event, NULL, 'event_only', NULL::INT FROM tdw_e WHERE event NOT IN (SELECT event FROM tdw_p)
UNION ALL
SELECT DISTINCT 'TDW', NULL, event_name, 'result_only', NULL::INT FROM tdw_r WHERE event_name NOT IN (SELECT event_name FROM tdw_p)
