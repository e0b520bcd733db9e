-- Each key's best valid row, from May if it has one, with its extra columns as delivered.
SELECT surrogate_key, passenger_count, rate_code, store_and_fwd_flag, airport_fee, cordon_fee
FROM (SELECT 1 AS load, * FROM april_judged UNION ALL BY NAME SELECT 2 AS load, * FROM may_judged)
WHERE is_valid
QUALIFY 1 = row_number() OVER (
    PARTITION BY surrogate_key
    ORDER BY load DESC, fare_amount, tip_amount, trip_distance, payment_type, PULocationID,
        DOLocationID, passenger_count, rate_code, store_and_fwd_flag, airport_fee, cordon_fee
)
