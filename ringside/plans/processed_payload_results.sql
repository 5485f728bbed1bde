-- Stored KCL result tables as typed fight rows with section labels.
WITH p AS (
  SELECT row_number() OVER () AS pid, event, rows FROM result_payloads WHERE rows IS NOT NULL
), e AS (
  SELECT pid, event, u.r.row_idx AS row_idx, u.r.cells AS cells
  FROM p, unnest(p.rows) AS u(r)
), b AS (
  SELECT *, (len(cells) > 0 AND len(list_filter(cells, lambda x: x IS NULL OR x <> cells[1])) = 0) AS banner FROM e
), l AS (
  SELECT *, coalesce(last_value(CASE WHEN banner THEN cells[1] END IGNORE NULLS) OVER (
      PARTITION BY pid ORDER BY row_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 'Main card') AS fight_card
  FROM b
), f AS (
  SELECT sha256(event) AS event_id, event AS event_name, fight_card,
    cells[1] AS weight_class, cells[2] AS winner, cells[4] AS loser, cells[5] AS method, cells[6] AS round, cells[7] AS time
  FROM l WHERE NOT banner
)
SELECT event_id, event_name, fight_card, weight_class, winner, loser, method,
    CASE WHEN regexp_full_match(replace(round, ',', ''), '[0-9]+(\.[0-9]+)?') THEN try_cast(regexp_extract(replace(round, ',', ''), '^[0-9]+') AS INTEGER) END AS round, CAST(try_cast(string_split_regex(time, '[:.]')[1] AS INTEGER) * 60 + try_cast(string_split_regex(time, '[:.]')[2] AS INTEGER) AS DOUBLE) AS time
FROM f WHERE (time IS NULL OR contains(time, ':') OR contains(time, '.'))
