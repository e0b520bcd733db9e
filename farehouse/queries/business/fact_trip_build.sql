-- One fact per Silver trip.
SELECT
    surrogate_key,
    pickup_date AS pickup_date_id,
    dropoff::DATE AS dropoff_date_id,
    strftime(pickup, '%H:%M:%S') AS pickup_time,
    pickup_hour,
    strftime(dropoff, '%H:%M:%S') AS dropoff_time,
    hour(dropoff)::INT AS dropoff_hour,
    PULocationID, DOLocationID, trip_duration_mins, trip_distance,
    fare_amount, tip_amount, total_amount,
    payment_type::INT AS payment_type
FROM history_silver
