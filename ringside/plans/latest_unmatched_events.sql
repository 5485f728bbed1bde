-- uses: unmatched_events
-- The ten most recent unmatched events per promotion.
SELECT promotion, rank, event, date FROM (
  SELECT promotion, row_number() OVER (PARTITION BY promotion ORDER BY date DESC NULLS LAST, event ASC)::INT AS rank, event, date
  FROM unmatched_events
) WHERE rank <= 10
