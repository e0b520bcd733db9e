-- April's trips replace or join those of history.
WITH merged AS (
    SELECT *, 'replaced' AS merge_action
    FROM april_silver SEMI JOIN history_silver USING (surrogate_key)
    UNION ALL
    SELECT *, 'inserted' FROM april_silver ANTI JOIN history_silver USING (surrogate_key)
    UNION ALL
    SELECT *, 'kept' FROM history_silver ANTI JOIN april_silver USING (surrogate_key)
)
SELECT
    surrogate_key,
    VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, PULocationID,
    DOLocationID, payment_type, fare_amount, tip_amount, total_amount,
    pickup_month, merge_action
FROM merged
