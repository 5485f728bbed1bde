-- First and last year per market and month.
SELECT market, month, min(year)::INT AS ymin, max(year)::INT AS ymax FROM market_sizes GROUP BY market, month
