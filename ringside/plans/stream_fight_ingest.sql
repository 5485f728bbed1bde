-- Distinct raw fight rows (ignoring scraped_at, earliest kept), typed per promotion.
WITH d AS (
  SELECT promotion, source_url, link, event_name, table_idx, row_idx, weight_class, weight, winner, loser, method, round, time, notes, fight_card, event, unnamed_8, min(scraped_at) AS scraped_at FROM fight_rows GROUP BY ALL
)
SELECT promotion, weight_class, winner, loser, method, CASE WHEN regexp_full_match(replace(round, ',', ''), '[0-9]+(\.[0-9]+)?') THEN try_cast(regexp_extract(replace(round, ',', ''), '^[0-9]+') AS INTEGER) END AS round, CAST(try_cast(string_split_regex(time, '[:.]')[1] AS INTEGER) * 60 + try_cast(string_split_regex(time, '[:.]')[2] AS INTEGER) AS DOUBLE) AS time, notes, fight_card, coalesce(event, event_name) AS event_name, NULL AS link, scraped_at FROM d WHERE promotion = 'VEL' AND (time IS NULL OR contains(time, ':') OR contains(time, '.'))
UNION ALL
SELECT promotion, weight_class, winner, loser, method, CASE WHEN regexp_full_match(replace(round, ',', ''), '[0-9]+(\.[0-9]+)?') THEN try_cast(regexp_extract(replace(round, ',', ''), '^[0-9]+') AS INTEGER) END AS round, CAST(try_cast(string_split_regex(time, '[:.]')[1] AS INTEGER) * 60 + try_cast(string_split_regex(time, '[:.]')[2] AS INTEGER) AS DOUBLE) AS time, NULL AS notes, fight_card, event_name, link, scraped_at FROM d WHERE promotion = 'BRW' AND (time IS NULL OR contains(time, ':') OR contains(time, '.'))
UNION ALL
SELECT promotion, coalesce(weight_class, weight) AS weight_class, winner, loser, method, CASE WHEN regexp_full_match(replace(round, ',', ''), '[0-9]+(\.[0-9]+)?') THEN try_cast(regexp_extract(replace(round, ',', ''), '^[0-9]+') AS INTEGER) END AS round, CAST(try_cast(string_split_regex(time, '[:.]')[1] AS INTEGER) * 60 + try_cast(string_split_regex(time, '[:.]')[2] AS INTEGER) AS DOUBLE) AS time, notes, fight_card, event_name, link, scraped_at FROM d WHERE promotion = 'TDW' AND (time IS NULL OR contains(time, ':') OR contains(time, '.'))
