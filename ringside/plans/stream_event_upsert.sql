-- The latest scraped row of each (promotion, event); ties broken by the
-- greatest (source_url, table_key, row_idx), then by the remaining columns.
SELECT promotion, event, source_url, table_key, row_idx, num, date, venue, location, attendance, ref, scraped_at FROM (
  SELECT *, row_number() OVER (PARTITION BY promotion, event
      ORDER BY scraped_at DESC NULLS LAST, source_url DESC NULLS LAST, table_key DESC NULLS LAST, row_idx DESC NULLS LAST,
               num DESC NULLS LAST, date DESC NULLS LAST, venue DESC NULLS LAST, location DESC NULLS LAST,
               attendance DESC NULLS LAST, ref DESC NULLS LAST) AS rn
  FROM event_rows
) WHERE rn = 1
