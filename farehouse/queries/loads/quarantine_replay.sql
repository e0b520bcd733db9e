-- Rows whose only fault is payment code 9 are released.
WITH replayed AS (
    SELECT
        *,
        (fare_ok AND distance_ok AND duration_ok AND order_ok AND date_ok AND payment_type = 9)
            IS TRUE AS is_released
    FROM history_judged
)
SELECT
    pickup_month,
    count(*) FILTER (is_released) AS released_rows,
    count(DISTINCT surrogate_key) FILTER (is_valid OR is_released)
        - count(DISTINCT surrogate_key) FILTER (is_valid) AS inserted_rows,
    count(*) FILTER (is_rejected AND NOT is_released) AS quarantine_rows,
    count(DISTINCT surrogate_key) FILTER (is_valid OR is_released) AS silver_rows
FROM replayed
GROUP BY pickup_month
