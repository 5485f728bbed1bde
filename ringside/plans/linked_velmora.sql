-- uses: processed_events_velmora, processed_results_velmora
-- VEL events linked to fights by four name rules, then a month fallback.
WITH e AS (
  SELECT *, replace(event, 'VEL:', 'Velmora Championship:') AS e1 FROM processed_events_velmora
), r AS (
  SELECT *,
    replace(event_name, 'Road to VEL:', 'Road to Velmora Championship:') AS r1,
    replace(replace(replace(event_name, 'Road to VEL:', 'Road to Velmora Championship:'),
        'Velmora Season Opener', 'VEL 1: First Light'),
        'Road to Velmora Championship: Night of Rivals 17', 'Road to VEL 8: Night of Rivals') AS r2
  FROM processed_results_velmora
), pass1 AS (
  SELECT e.*, r.weight_class, r.winner, r.loser, r.method, r.round, r.time, r.notes, r.fight_card, r.event_name,
    r.event_name IS NOT NULL AS hit
  FROM e LEFT JOIN r ON (
    e.e1 = r.r2
    OR split_part(e.event, ':', 1) = r.r2
    OR lower(trim(split_part(e.e1, ':', -1), ' ')) = lower(trim(split_part(r.r1, ':', -1), ' '))
    OR regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(e.e1, '\bI\b', '1', 'g'), '\bII\b', '2', 'g'), '\bIII\b', '3', 'g'), '\bIV\b', '4', 'g'), '\bV\b', '5', 'g'), '\bVI\b', '6', 'g'), '\bVII\b', '7', 'g'), '\bVIII\b', '8', 'g'), '\bIX\b', '9', 'g'), '\bX\b', '10', 'g') = r.r2
  )
), fb AS (
  SELECT e.event_num, e.event, e.date, e.venue, e.city, e.state, e.country, e.attendance, e.e1,
    r.weight_class, r.winner, r.loser, r.method, r.round, r.time, r.notes, r.fight_card, r.event_name
  FROM (SELECT * FROM pass1 WHERE NOT hit) e
  JOIN r ON contains(e.e1, 'Hero Series')
    AND r.r2 = (CASE WHEN starts_with(e.e1, 'VEL Hero Series') THEN 'VEL Hero Series' ELSE '' END) || ' ' || strftime(e.date, '%B')
), still AS (
  SELECT * FROM pass1 p WHERE NOT hit AND NOT EXISTS (
    SELECT 1 FROM fb WHERE fb.event IS NOT DISTINCT FROM p.event AND fb.date IS NOT DISTINCT FROM p.date)
), rows AS (
  SELECT event_num, e1, date, venue, city, state, country, attendance, weight_class, winner, loser, method, round, time, notes, fight_card, event_name FROM pass1 WHERE hit
  UNION ALL
  SELECT event_num, e1, date, venue, city, state, country, attendance, weight_class, winner, loser, method, round, time, notes, fight_card, event_name FROM fb
  UNION ALL
  SELECT event_num, e1, date, venue, city, state, country, attendance, weight_class, winner, loser, method, round, time, notes, fight_card, event_name FROM still
)
SELECT DISTINCT CASE WHEN event_num = '–' THEN 'cancelled' ELSE event_num END AS event_num,
    e1 AS event, date, venue, city, state, country, attendance,
    weight_class, winner, loser, method, round, time, notes, fight_card, event_name
FROM rows
