-- Typed BRW fight rows.
SELECT weight_class, 
    winner, 
    loser, 
    method, 
    CASE WHEN regexp_full_match(replace(round, ',', ''), '[0-9]+(\.[0-9]+)?') THEN try_cast(regexp_extract(replace(round, ',', ''), '^[0-9]+') AS INTEGER) END AS round, 
    CAST(try_cast(string_split_regex(time, '[:.]')[1] AS INTEGER) * 60 + try_cast(string_split_regex(time, '[:.]')[2] AS INTEGER) AS DOUBLE) AS time, 
    fight_card, 
    event_name, 
    link
FROM fight_rows
WHERE promotion = 'BRW' AND (time IS NULL OR contains(time, ':') OR contains(time, '.'))
