-- The rejects on which each rule is false.
SELECT
    sum((fare_ok IS FALSE)::INT)::BIGINT AS count_invalid_fare,
    sum((distance_ok IS FALSE)::INT)::BIGINT AS count_invalid_distance,
    sum((duration_ok IS FALSE)::INT)::BIGINT AS count_invalid_duration,
    sum((order_ok IS FALSE)::INT)::BIGINT AS count_negative_trip_time,
    sum((date_ok IS FALSE)::INT)::BIGINT AS count_pre_2024,
    sum((payment_ok IS FALSE)::INT)::BIGINT AS count_invalid_payment_type
FROM history_judged
WHERE is_rejected
