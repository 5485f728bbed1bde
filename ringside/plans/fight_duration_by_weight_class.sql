-- uses: combat_catalogue
-- Average stopping round and clock time per organization and weight class.
SELECT organization, weight_class, count(*)::BIGINT AS fights, avg(round) AS mean_round, avg(time) AS mean_time
FROM combat_catalogue WHERE round IS NOT NULL AND time IS NOT NULL
GROUP BY organization, weight_class
