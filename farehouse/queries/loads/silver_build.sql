-- The Silver trips of history.
SELECT
    surrogate_key,
    VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
    rate_code, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra,
    tip_amount, tolls_amount, total_amount, airport_fee, trip_note, file_month,
    pickup_date, pickup_month, pickup_hour, trip_duration_mins, valid_pu_borough
FROM history_silver
