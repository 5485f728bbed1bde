-- uses: processed_events_kestrel, processed_payload_results
-- KCL events joined to their payload fights on the event id.
SELECT e.event_num, e.event, e.date, e.venue, e.city, e.state, e.country, e.attendance, r.weight_class, r.winner, r.loser, r.method, r.round, r.time, r.fight_card
FROM processed_events_kestrel e JOIN processed_payload_results r ON e.event_id = r.event_id
