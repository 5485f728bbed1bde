-- uses: combat_catalogue
-- Events before their promotion was founded, events with several dates, fighters in two places.
WITH rows AS (
  SELECT organization, event, date, winner, loser,
    CASE WHEN coalesce(city, state, country) IS NOT NULL
      THEN coalesce(city, '') || '|' || coalesce(state, '') || '|' || coalesce(country, '') END AS place
  FROM combat_catalogue
), sides AS (
  SELECT nullif(regexp_replace(replace(name, chr(160), ' '), '^\s+|\s+$', '', 'g'), '') AS fighter, date, place
  FROM (SELECT unnest([winner, loser]) AS name, date, place FROM rows)
)
SELECT DISTINCT 'before_founding' AS rule, organization, event AS name, date, [founded::VARCHAR] AS found
FROM rows JOIN (SELECT code, min(founded) AS founded FROM promotions GROUP BY code) p ON p.code = organization
WHERE date < founded
UNION ALL
SELECT 'several_dates', organization, event, NULL, list_sort(list(DISTINCT date::VARCHAR))
FROM rows WHERE date IS NOT NULL GROUP BY organization, event HAVING count(DISTINCT date) > 1
UNION ALL
SELECT 'two_places', NULL, fighter, date, list_sort(list(DISTINCT place))
FROM sides WHERE fighter IS NOT NULL AND date IS NOT NULL AND place IS NOT NULL GROUP BY fighter, date HAVING count(DISTINCT place) > 1
