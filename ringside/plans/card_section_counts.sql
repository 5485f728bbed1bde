-- uses: combat_catalogue
-- Fights and distinct events per card section and organization.
SELECT organization, fight_card, count(*)::BIGINT AS fights, count(DISTINCT (event, date))::BIGINT AS events
FROM combat_catalogue WHERE fight_card IS NOT NULL GROUP BY organization, fight_card
