-- The string columns of the raw event rows, exactly as stored.
SELECT promotion, source_url, table_key, num, event, date, venue, location, attendance, ref FROM event_rows
