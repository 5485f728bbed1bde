-- Header and row widths of the stored result tables.
WITH p AS (
  SELECT row_number() OVER () AS pid, CASE WHEN header IS NOT NULL THEN len(header) END AS hw, rows
  FROM result_payloads WHERE rows IS NOT NULL
), e AS (
  SELECT pid, hw, len(u.r.cells) AS cw FROM p, unnest(p.rows) AS u(r)
)
SELECT hw::INT AS header_width, cw::INT AS cells_width, count(*)::BIGINT AS rows, count(DISTINCT pid)::BIGINT AS payloads
FROM e GROUP BY 1, 2
