-- uses: processed_events_kestrel, processed_events_velmora, processed_events_brasswing, processed_events_tidewater, processed_events_orrin
-- Venues placed in more than one location.
WITH v AS (
  SELECT venue, city, state, country FROM processed_events_kestrel
  UNION ALL SELECT venue, city, state, country FROM processed_events_velmora
  UNION ALL SELECT venue, city, state, country FROM processed_events_brasswing
  UNION ALL SELECT venue, city, state, country FROM processed_events_tidewater
  UNION ALL SELECT venue, city, state, country FROM processed_events_orrin
)
SELECT venue, count(DISTINCT (city, state, country))::BIGINT AS locations
FROM v WHERE venue IS NOT NULL AND (city IS NOT NULL OR state IS NOT NULL OR country IS NOT NULL)
GROUP BY venue HAVING count(DISTINCT (city, state, country)) > 1
