-- uses: processed_events_kestrel, processed_events_velmora, processed_events_brasswing, processed_events_tidewater
-- Count, mean, sample deviation and range of attendance per promotion.
WITH a AS (
  SELECT 'KCL' AS promotion, attendance FROM processed_events_kestrel
  UNION ALL SELECT 'VEL', attendance FROM processed_events_velmora
  UNION ALL SELECT 'BRW', attendance FROM processed_events_brasswing
  UNION ALL SELECT 'TDW', attendance FROM processed_events_tidewater
)
SELECT promotion, count(attendance)::BIGINT AS n, avg(attendance) AS mean, stddev_samp(attendance) AS stddev,
    min(attendance)::INT AS min, max(attendance)::INT AS max
FROM a GROUP BY promotion
