-- Each negative fare beside the trip with the opposite amounts.
WITH reversal AS (
    SELECT
        VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
        fare_amount, total_amount, count(*) AS copies
    FROM combined_raw
    WHERE fare_amount < 0
    GROUP BY ALL
)
SELECT reversal.*, trip.surrogate_key AS reversed_key
FROM reversal
LEFT JOIN combined_silver AS trip
    ON trip.pickup = reversal.tpep_pickup_datetime
    AND trip.dropoff = reversal.tpep_dropoff_datetime
    AND trip.VendorID IS NOT DISTINCT FROM reversal.VendorID
    AND trip.PULocationID IS NOT DISTINCT FROM reversal.PULocationID
    AND trip.DOLocationID IS NOT DISTINCT FROM reversal.DOLocationID
    AND trip.fare_amount = -reversal.fare_amount
    AND trip.total_amount IS NOT DISTINCT FROM -reversal.total_amount
