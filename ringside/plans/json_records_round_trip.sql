-- The listing records exactly as stored.
SELECT event_name, event_details, event_date, event_locations FROM listing_rows
