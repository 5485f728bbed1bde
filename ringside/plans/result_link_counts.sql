-- Fight rows per promotion and event link.
SELECT promotion, link, count(*)::BIGINT AS fights FROM fight_rows GROUP BY promotion, link
