-- Each reject with the rules that it does not meet.
SELECT
    VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, PULocationID,
    DOLocationID, payment_type, fare_amount, tip_amount, total_amount, file_month,
    concat_ws(
        ',',
        if(fare_ok, NULL, 'invalid_fare'),
        if(distance_ok, NULL, 'invalid_distance'),
        if(duration_ok, NULL, 'invalid_duration'),
        if(order_ok, NULL, 'negative_trip_time'),
        if(date_ok, NULL, 'pre_2024'),
        if(payment_ok, NULL, 'invalid_payment_type')
    ) AS error_reason
FROM history_judged
WHERE is_rejected
