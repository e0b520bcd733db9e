-- All raw rows in the standard layout, with the column that May adds.
SELECT
    VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
    try_cast(if(passenger_count % 1 = 0, passenger_count, NULL) AS BIGINT) AS passenger_count,
    trip_distance,
    rate_code, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra,
    tip_amount, tolls_amount, total_amount, airport_fee, trip_note, file_month, cordon_fee
FROM (FROM combined_raw UNION ALL BY NAME FROM may_raw)
