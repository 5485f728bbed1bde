-- Repaired, labelled and typed KCL event list with content ids.
WITH r0 AS (
  SELECT source_url, table_key, row_idx, num, event, date, venue, location, attendance, ref
  FROM event_rows WHERE promotion = 'KCL'
), r1 AS (
  SELECT source_url, table_key, row_idx, num, event,
    CASE WHEN ref IS NULL THEN coalesce(CASE WHEN (date IS NOT NULL AND (contains(date, '[') OR contains(date, ']'))) THEN date END, CASE WHEN (venue IS NOT NULL AND (contains(venue, '[') OR contains(venue, ']'))) THEN venue END, CASE WHEN (location IS NOT NULL AND (contains(location, '[') OR contains(location, ']'))) THEN location END, CASE WHEN (attendance IS NOT NULL AND (contains(attendance, '[') OR contains(attendance, ']'))) THEN attendance END) ELSE ref END AS ref,
    CASE WHEN ref IS NULL AND (date IS NOT NULL AND (contains(date, '[') OR contains(date, ']'))) THEN NULL ELSE date END AS date,
    CASE WHEN ref IS NULL AND (venue IS NOT NULL AND (contains(venue, '[') OR contains(venue, ']'))) THEN NULL ELSE venue END AS venue,
    CASE WHEN ref IS NULL AND (location IS NOT NULL AND (contains(location, '[') OR contains(location, ']'))) THEN NULL ELSE location END AS location,
    CASE WHEN ref IS NULL AND (attendance IS NOT NULL AND (contains(attendance, '[') OR contains(attendance, ']'))) THEN NULL ELSE attendance END AS attendance
  FROM r0
), r2 AS (
  SELECT source_url, table_key, row_idx, num, event, ref,
    CASE WHEN attendance IS NULL THEN coalesce(CASE WHEN (date IS NOT NULL AND (regexp_full_match(date, '[0-9,]+') AND regexp_matches(date, '[0-9]'))) THEN date END, CASE WHEN (venue IS NOT NULL AND (regexp_full_match(venue, '[0-9,]+') AND regexp_matches(venue, '[0-9]'))) THEN venue END, CASE WHEN (location IS NOT NULL AND (regexp_full_match(location, '[0-9,]+') AND regexp_matches(location, '[0-9]'))) THEN location END) ELSE attendance END AS attendance,
    CASE WHEN attendance IS NULL AND (date IS NOT NULL AND (regexp_full_match(date, '[0-9,]+') AND regexp_matches(date, '[0-9]'))) THEN NULL ELSE date END AS date,
    CASE WHEN attendance IS NULL AND (venue IS NOT NULL AND (regexp_full_match(venue, '[0-9,]+') AND regexp_matches(venue, '[0-9]'))) THEN NULL ELSE venue END AS venue,
    CASE WHEN attendance IS NULL AND (location IS NOT NULL AND (regexp_full_match(location, '[0-9,]+') AND regexp_matches(location, '[0-9]'))) THEN NULL ELSE location END AS location
  FROM r1
), r3 AS (
  SELECT source_url, table_key, row_idx, num, event, ref, attendance,
    CASE WHEN date IS NOT NULL AND NOT regexp_matches(date, '[0-9]{4}$') THEN NULL ELSE date END AS date,
    CASE WHEN date IS NOT NULL AND NOT regexp_matches(date, '[0-9]{4}$') THEN date ELSE venue END AS venue,
    CASE WHEN date IS NOT NULL AND NOT regexp_matches(date, '[0-9]{4}$') THEN venue ELSE location END AS location
  FROM r2
), r4 AS (
  SELECT num, event, last_value(date IGNORE NULLS) OVER (PARTITION BY source_url, table_key ORDER BY row_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS date, last_value(venue IGNORE NULLS) OVER (PARTITION BY source_url, table_key ORDER BY row_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS venue, last_value(location IGNORE NULLS) OVER (PARTITION BY source_url, table_key ORDER BY row_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS location, last_value(attendance IGNORE NULLS) OVER (PARTITION BY source_url, table_key ORDER BY row_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS attendance
  FROM r3
), r5 AS (
  SELECT
    CASE WHEN num IS NULL THEN 'future' WHEN regexp_full_match(num, '[0-9]+') THEN num ELSE 'cancelled' END AS event_num,
    event,
    CAST(coalesce(CASE WHEN regexp_full_match(date, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') THEN try_strptime(date, '%B %-d, %Y') END, CASE WHEN regexp_full_match(date, '[0-9]{1,2} [A-Za-z]+ [0-9]{4}') THEN try_strptime(date, '%-d %B %Y') END, CASE WHEN regexp_full_match(date, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}') THEN try_strptime(date, '%b %-d, %Y') END, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END) AS DATE) AS date,
    CASE WHEN venue = '—' THEN NULL ELSE venue END AS venue,
    CASE WHEN location = '—' THEN NULL ELSE location END AS location,
    CASE WHEN num IS NOT NULL THEN CASE WHEN regexp_full_match(replace(attendance, ',', ''), '[0-9]+(\.[0-9]+)?') THEN try_cast(regexp_extract(replace(attendance, ',', ''), '^[0-9]+') AS INTEGER) END END AS attendance
  FROM r4
), lookup AS (
  SELECT venue, min(location) AS fill FROM r5
  WHERE venue IS NOT NULL AND location IS NOT NULL
  GROUP BY venue HAVING count(DISTINCT location) = 1
), r6 AS (
  SELECT r5.event_num, r5.event, r5.date, r5.venue, coalesce(r5.location, lookup.fill) AS location, r5.attendance
  FROM r5 LEFT JOIN lookup ON r5.venue = lookup.venue
)
SELECT sha256(event) AS event_id, event_num, event, date, venue,
    CASE WHEN len(string_split(location, ',')) = 3 THEN string_split(location, ',')[1] END AS city,
    CASE WHEN len(string_split(location, ',')) = 3 THEN string_split(location, ',')[2] ELSE string_split(location, ',')[1] END AS state,
    regexp_replace(string_split(location, ',')[-1], '[^a-zA-Z0-9 ]', '', 'g') AS country,
    attendance
FROM r6
