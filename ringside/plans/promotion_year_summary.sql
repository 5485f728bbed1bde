-- uses: combat_catalogue
-- Events, fights and attendance per organization and calendar year.
WITH ev AS (
  SELECT organization, event, date, count(winner) AS fights, max(attendance) AS attendance
  FROM combat_catalogue WHERE date IS NOT NULL GROUP BY organization, event, date
)
SELECT organization, year(date)::INT AS year, count(*)::BIGINT AS events, sum(fights)::BIGINT AS fights,
    sum(attendance)::BIGINT AS attendance
FROM ev GROUP BY organization, year(date)
