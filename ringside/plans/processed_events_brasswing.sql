-- Typed BRW event list: one row per raw row.
WITH r AS (
  SELECT num, event, date, venue AS venue, location AS loc, attendance
  FROM event_rows WHERE promotion = 'BRW'
)
SELECT num AS event_num, event,
    CAST(coalesce(CASE WHEN regexp_full_match(date, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') THEN try_strptime(date, '%B %-d, %Y') END) AS DATE) AS date,
    venue,
    CASE WHEN len(string_split(loc, ',')) = 3 THEN string_split(loc, ',')[1] END AS city,
    CASE WHEN len(string_split(loc, ',')) = 3 THEN string_split(loc, ',')[2] ELSE string_split(loc, ',')[1] END AS state,
    regexp_replace(string_split(loc, ',')[-1], '[^a-zA-Z0-9 ]', '', 'g') AS country,
    CASE WHEN regexp_full_match(attendance, '[0-9]+(\.[0-9]+)?') THEN try_cast(regexp_extract(attendance, '^[0-9]+') AS INTEGER) END AS attendance
FROM r
