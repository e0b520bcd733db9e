-- The Silver trips of three chosen months.
SELECT
    surrogate_key,
    VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, PULocationID,
    DOLocationID, payment_type, fare_amount, tip_amount, total_amount,
    valid_pu_borough, pickup_month
FROM history_silver
WHERE pickup_month IN ('2024-01', '2024-03', '2024-06')
