-- uses: processed_events_brasswing, processed_results_brasswing
-- BRW events left-joined to fights when any name rule holds.
SELECT DISTINCT
    CASE WHEN regexp_full_match(e.event_num, '[0-9]+') THEN e.event_num ELSE 'cancelled' END AS event_num,
    e.event, e.date, e.venue, e.city, e.state, e.country, e.attendance, r.weight_class, r.winner, r.loser, r.method, r.round, r.time, r.fight_card, r.event_name, r.link
FROM processed_events_brasswing e LEFT JOIN processed_results_brasswing r ON (
    e.event = r.event_name
    OR 'Brasswing ' || split_part(e.event, '/', -1) = split_part(r.event_name, '/', -1)
    OR split_part(e.event, ':', 1) = r.event_name
    OR e.event = split_part(r.event_name, '/', 1)
)
