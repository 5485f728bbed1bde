-- uses: combat_catalogue
-- First and last fight date and distinct events per fighter.
WITH sides AS (
  SELECT nullif(regexp_replace(replace(winner, chr(160), ' '), '^\s+|\s+$', '', 'g'), '') AS fighter, organization, event, date FROM combat_catalogue
  UNION ALL
  SELECT nullif(regexp_replace(replace(loser, chr(160), ' '), '^\s+|\s+$', '', 'g'), ''), organization, event, date FROM combat_catalogue
)
SELECT fighter, min(date) AS first_date, max(date) AS last_date,
    count(DISTINCT (organization, event, date))::BIGINT AS events
FROM sides WHERE fighter IS NOT NULL GROUP BY fighter
