-- Silver in which each key's latest delivery wins.
WITH winners AS (
    FROM combined_judged
    WHERE is_valid
    QUALIFY 1 = row_number() OVER (
        PARTITION BY surrogate_key
        ORDER BY file_month DESC, fare_amount, tip_amount, trip_distance, payment_type,
            PULocationID, DOLocationID
    )
)
SELECT
    surrogate_key,
    VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, PULocationID,
    DOLocationID, payment_type, fare_amount, tip_amount, total_amount, file_month,
    pickup_month,
    coalesce(Borough, 'Unknown') AS valid_pu_borough
FROM winners LEFT JOIN zones ON LocationID = PULocationID
