-- Rows per delivery and first unmet rule.
SELECT
    file_month,
    CASE
        WHEN fare_ok IS NOT TRUE THEN 'invalid_fare'
        WHEN distance_ok IS NOT TRUE THEN 'invalid_distance'
        WHEN duration_ok IS NOT TRUE THEN 'invalid_duration'
        WHEN order_ok IS NOT TRUE THEN 'negative_trip_time'
        WHEN date_ok IS NOT TRUE THEN 'pre_2024'
        WHEN payment_ok IS NOT TRUE THEN 'invalid_payment_type'
        WHEN date_trunc('month', pickup) != file_month THEN 'out_of_month'
        ELSE 'accepted'
    END AS outcome,
    count(*) AS row_count
FROM combined_judged
GROUP BY file_month, outcome
