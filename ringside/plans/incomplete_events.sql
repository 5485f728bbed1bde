-- uses: processed_events_kestrel, processed_events_velmora, processed_events_brasswing, processed_events_tidewater, processed_events_orrin
-- Processed events with any fact missing.
WITH events AS (
  SELECT 'KCL' AS promotion, * EXCLUDE (event_id) FROM processed_events_kestrel
  UNION ALL BY NAME SELECT 'VEL' AS promotion, * FROM processed_events_velmora
  UNION ALL BY NAME SELECT 'BRW' AS promotion, * FROM processed_events_brasswing
  UNION ALL BY NAME SELECT 'TDW' AS promotion, * FROM processed_events_tidewater
  UNION ALL BY NAME SELECT 'ORM' AS promotion, * FROM processed_events_orrin
)
SELECT * FROM (
  SELECT promotion, event_num, event, date, venue, city, state, country, attendance,
    list_filter([
      CASE WHEN event_num IS NULL THEN 'event_num' END, CASE WHEN event IS NULL THEN 'event' END,
      CASE WHEN date IS NULL THEN 'date' END, CASE WHEN venue IS NULL THEN 'venue' END,
      CASE WHEN city IS NULL THEN 'city' END, CASE WHEN state IS NULL THEN 'state' END,
      CASE WHEN country IS NULL THEN 'country' END,
      CASE WHEN attendance IS NULL AND promotion <> 'ORM' THEN 'attendance' END
    ], lambda x: x IS NOT NULL) AS missing
  FROM events
) WHERE len(missing) > 0
