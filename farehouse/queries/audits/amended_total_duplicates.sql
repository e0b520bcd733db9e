-- The rides with several Silver rows.
SELECT
    VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
    count(*) AS versions,
    min(total_amount) AS min_total,
    max(total_amount) AS max_total,
    (sum(total_cents) - max(total_cents)) / 100 AS excess_revenue
FROM combined_silver
GROUP BY ALL
HAVING versions > 1
