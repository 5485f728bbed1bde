-- uses: linked_velmora, linked_brasswing, linked_tidewater
-- Events that no rule or fallback links to any fight.
SELECT DISTINCT 'VEL' AS promotion, event, date FROM linked_velmora WHERE event_name IS NULL
UNION
SELECT DISTINCT 'BRW', event, date FROM linked_brasswing WHERE event_name IS NULL
UNION
SELECT DISTINCT 'TDW', event, date FROM linked_tidewater WHERE event_name IS NULL
