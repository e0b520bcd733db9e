-- The rows of each layer after a load of history.
SELECT 'quarantine' AS layer, count(*) AS row_count FROM history_judged WHERE is_rejected
UNION ALL
SELECT 'silver', count(*) FROM history_silver
UNION ALL
SELECT 'daily_metrics', count(DISTINCT pickup_date) FROM history_silver
UNION ALL
SELECT 'tip_rates', count(DISTINCT (valid_pu_borough, pickup_hour)) FROM history_silver
