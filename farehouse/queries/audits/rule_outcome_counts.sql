-- Rows per combination of rule outcomes.
SELECT
    fare_ok, distance_ok, duration_ok, order_ok, date_ok, payment_ok, is_valid,
    count(*) AS row_count
FROM history_judged
GROUP BY ALL
