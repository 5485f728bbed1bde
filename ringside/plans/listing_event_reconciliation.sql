-- uses: processed_events_kestrel
-- Stats listing against the KCL event list.
WITH l AS (
  SELECT event_name AS name, min(CAST(coalesce(CASE WHEN regexp_full_match(event_date, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') THEN try_strptime(event_date, '%B %-d, %Y') END) AS DATE)) AS d FROM listing_rows
  WHERE event_name IS NOT NULL GROUP BY event_name
), e AS (
  SELECT event AS name, min(date) AS d FROM processed_events_kestrel WHERE event IS NOT NULL GROUP BY event
)
SELECT coalesce(l.name, e.name) AS name, l.name IS NOT NULL AS in_listing, e.name IS NOT NULL AS in_list,
    l.d AS listing_date, e.d AS list_date,
    CASE WHEN l.d IS NOT NULL AND e.d IS NOT NULL THEN l.d = e.d END AS date_match
FROM l FULL OUTER JOIN e ON l.name = e.name
