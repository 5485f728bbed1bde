-- Fight rows per promotion and calendar day of scraped_at.
SELECT promotion, CAST(scraped_at AS DATE) AS day, count(*)::BIGINT AS rows FROM fight_rows GROUP BY 1, 2
