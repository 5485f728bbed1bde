-- uses: densify_market_years
-- Previous year's size and the difference, per market and month.
SELECT market, month, year, size,
    coalesce(lag(size) OVER (PARTITION BY market, month ORDER BY year), 0)::BIGINT AS prev_year,
    (size - coalesce(lag(size) OVER (PARTITION BY market, month ORDER BY year), 0))::BIGINT AS yoy_growth
FROM densify_market_years
