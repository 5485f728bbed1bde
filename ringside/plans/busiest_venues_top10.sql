-- uses: processed_events_kestrel, processed_events_velmora, processed_events_brasswing, processed_events_tidewater, processed_events_orrin
-- The ten venues with the most distinct (event, date) pairs.
WITH v AS (
  SELECT venue, event, date FROM processed_events_kestrel
  UNION ALL SELECT venue, event, date FROM processed_events_velmora
  UNION ALL SELECT venue, event, date FROM processed_events_brasswing
  UNION ALL SELECT venue, event, date FROM processed_events_tidewater
  UNION ALL SELECT venue, event, date FROM processed_events_orrin
), c AS (
  SELECT venue, count(DISTINCT (event, date))::BIGINT AS events FROM v WHERE venue IS NOT NULL GROUP BY venue
)
SELECT row_number() OVER (ORDER BY events DESC, venue ASC)::INT AS rank, venue, events
FROM c ORDER BY events DESC, venue ASC LIMIT 10
