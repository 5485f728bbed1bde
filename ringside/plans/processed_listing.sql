-- Stats listing records split and typed.
SELECT event_details,
    CAST(coalesce(CASE WHEN regexp_full_match(event_date, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') THEN try_strptime(event_date, '%B %-d, %Y') END) AS DATE) AS event_date,
    string_split_regex(event_name, ':| vs\. ')[1] AS event_title,
    string_split_regex(event_name, ':| vs\. ')[2] AS fighter1,
    string_split_regex(event_name, ':| vs\. ')[3] AS fighter2,
    string_split(event_locations, ', ')[1] AS city,
    string_split(event_locations, ', ')[2] AS state,
    string_split(event_locations, ', ')[3] AS country
FROM listing_rows
