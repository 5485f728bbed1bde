-- VEL result names that no loose test connects to an event name.
WITH e AS (
  SELECT DISTINCT event FROM event_rows WHERE promotion = 'VEL' AND event IS NOT NULL
), n AS (
  SELECT DISTINCT replace(event_name, '[edit]', '') AS event_name FROM fight_rows WHERE promotion = 'VEL' AND event_name IS NOT NULL
)
SELECT event_name FROM n WHERE NOT EXISTS (
  SELECT 1 FROM e WHERE e.event = n.event_name
    OR e.event = replace(n.event_name, 'Velmora Championship', 'VEL')
    OR trim(split_part(e.event, ':', -1)) = trim(split_part(n.event_name, ':', -1))
    OR trim(split_part(e.event, ':', 1)) = trim(split_part(n.event_name, ':', 1))
)
