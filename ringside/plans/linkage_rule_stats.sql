-- uses: linkage_audit, processed_results_velmora, processed_results_brasswing, processed_results_tidewater
-- Matched name pairs and the result rows behind them, per promotion and rule.
WITH m AS (SELECT * FROM linkage_audit WHERE status = 'matched'),
n AS (SELECT promotion, rule, count(*)::BIGINT AS names FROM m GROUP BY promotion, rule),
r AS (
  SELECT 'VEL' AS promotion, event_name FROM processed_results_velmora
  UNION ALL SELECT 'BRW', event_name FROM processed_results_brasswing
  UNION ALL SELECT 'TDW', event_name FROM processed_results_tidewater
),
f AS (
  SELECT k.promotion, k.rule, count(*)::BIGINT AS fights
  FROM (SELECT DISTINCT promotion, rule, event_name FROM m) k JOIN r ON k.promotion = r.promotion AND k.event_name = r.event_name
  GROUP BY k.promotion, k.rule
)
SELECT n.promotion, n.rule, n.names, coalesce(f.fights, 0)::BIGINT AS fights
FROM n LEFT JOIN f ON n.promotion = f.promotion AND n.rule = f.rule
