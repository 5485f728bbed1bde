-- uses: promotion_year_summary
-- Yearly attendance with gaps filled and the change from the year before.
WITH y AS (
  SELECT organization, year, coalesce(attendance, 0)::BIGINT AS attendance FROM promotion_year_summary
), b AS (
  SELECT organization, min(year) AS lo, max(year) AS hi FROM y GROUP BY organization
), g AS (
  SELECT b.organization, gs.year::INT AS year FROM b, generate_series(b.lo, b.hi) AS gs(year)
), d AS (
  SELECT g.organization, g.year, coalesce(y.attendance, 0)::BIGINT AS attendance
  FROM g LEFT JOIN y ON g.organization = y.organization AND g.year = y.year
)
SELECT organization, year, attendance,
    coalesce(lag(attendance) OVER (PARTITION BY organization ORDER BY year), 0)::BIGINT AS prev_year,
    (attendance - coalesce(lag(attendance) OVER (PARTITION BY organization ORDER BY year), 0))::BIGINT AS change
FROM d
