-- Each key's best valid row from the latest delivery that has one.
SELECT
    surrogate_key, trip_distance, payment_type, fare_amount, tip_amount, total_amount, airport_fee,
    cordon_fee, file_month, pickup_month
FROM (FROM april_judged UNION ALL BY NAME FROM may_judged)
WHERE is_valid
QUALIFY 1 = row_number() OVER (
    PARTITION BY surrogate_key
    ORDER BY file_month DESC, fare_amount, tip_amount, trip_distance, payment_type, PULocationID,
        DOLocationID, airport_fee, cordon_fee
)
