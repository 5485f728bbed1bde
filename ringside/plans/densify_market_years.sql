-- Every year between each market's first and last, missing years as 0.
WITH s AS (
  SELECT market, month, year, sum(coalesce(size, 0))::BIGINT AS size FROM market_sizes GROUP BY market, month, year
), b AS (
  SELECT market, month, min(year) AS lo, max(year) AS hi FROM s GROUP BY market, month
), g AS (
  SELECT b.market, b.month, gs.year::INT AS year FROM b, generate_series(b.lo, b.hi) AS gs(year)
)
SELECT g.market, g.month, g.year, coalesce(s.size, 0)::BIGINT AS size
FROM g LEFT JOIN s ON g.market = s.market AND g.month = s.month AND g.year = s.year
