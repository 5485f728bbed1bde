-- uses: processed_events_tidewater, processed_results_tidewater
-- TDW events left-joined to fights, ignoring colons.
SELECT e.event_num, e.event, e.date, e.venue, e.city, e.state, e.country, e.attendance, r.weight_class, r.winner, r.loser, r.method, r.round, r.time, r.notes, r.fight_card, r.event_name, r.link
FROM processed_events_tidewater e LEFT JOIN processed_results_tidewater r ON (
    e.event = r.event_name
    OR replace(e.event, ':', '') = r.event_name
    OR replace(e.event, ':', '') = replace(r.event_name, ':', '')
    OR split_part(e.event, ':', 1) = replace(r.event_name, ':', '')
)
