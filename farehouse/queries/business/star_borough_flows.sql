-- The same flows straight from Silver and the lookup.
SELECT
    valid_pu_borough AS pickup_borough,
    coalesce(Borough, 'Unknown') AS dropoff_borough,
    isodow(pickup) >= 6 AS is_weekend,
    count(*) AS trip_count,
    count(*) FILTER (dropoff::DATE > pickup_date) AS overnight_trips,
    sum(total_cents) / 100 AS total_revenue,
    avg(trip_seconds) / 60 AS avg_duration_mins
FROM history_silver LEFT JOIN zones ON LocationID = DOLocationID
GROUP BY pickup_borough, dropoff_borough, is_weekend
