-- uses: combat_catalogue
-- Wins, losses, draws and no-contests per fighter.
WITH rows AS (
  SELECT nullif(regexp_replace(replace(winner, chr(160), ' '), '^\s+|\s+$', '', 'g'), '') AS w, nullif(regexp_replace(replace(loser, chr(160), ' '), '^\s+|\s+$', '', 'g'), '') AS l,
    coalesce(starts_with(method, 'Draw'), false) AS draw,
    coalesce(starts_with(method, 'No Contest'), false) AND NOT coalesce(starts_with(method, 'Draw'), false) AS nc
  FROM combat_catalogue
), sides AS (
  SELECT w AS fighter, 1 AS fights, CASE WHEN NOT draw AND NOT nc THEN 1 ELSE 0 END AS wins, 0 AS losses,
    draw::INT AS draws, nc::INT AS ncs FROM rows WHERE w IS NOT NULL
  UNION ALL
  SELECT l, CASE WHEN l = w THEN 0 ELSE 1 END, 0, CASE WHEN NOT draw AND NOT nc THEN 1 ELSE 0 END,
    draw::INT, nc::INT FROM rows WHERE l IS NOT NULL
)
SELECT fighter, sum(fights)::BIGINT AS fights, sum(wins)::BIGINT AS wins, sum(losses)::BIGINT AS losses,
    sum(draws)::BIGINT AS draws, sum(ncs)::BIGINT AS no_contests
FROM sides GROUP BY fighter
