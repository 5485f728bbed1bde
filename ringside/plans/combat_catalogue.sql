-- uses: linked_kestrel, linked_velmora, linked_brasswing, linked_tidewater
-- The four linked tables tagged and unioned, each row once.
SELECT 'KCL' AS organization, event_num, event, date, venue, city, state, country, attendance, weight_class, winner, loser, method, round, time, NULL AS notes, fight_card, NULL AS event_name, NULL AS link FROM linked_kestrel
UNION ALL
SELECT 'VEL' AS organization, event_num, event, date, venue, city, state, country, attendance, weight_class, winner, loser, method, round, time, notes, fight_card, event_name, NULL AS link FROM linked_velmora
UNION ALL
SELECT 'BRW' AS organization, event_num, event, date, venue, city, state, country, attendance, weight_class, winner, loser, method, round, time, NULL AS notes, fight_card, event_name, link FROM linked_brasswing
UNION ALL
SELECT 'TDW' AS organization, event_num, event, date, venue, city, state, country, attendance, weight_class, winner, loser, method, round, time, notes, fight_card, event_name, link FROM linked_tidewater
