-- Percentiles picked by position from each route's sorted values.
SELECT
    PULocationID, DOLocationID,
    count(*) AS trip_count,
    list_sort(list(trip_duration_mins))[(count(*) + 1) // 2] AS median_duration_mins,
    list_sort(list(trip_duration_mins))[(9 * count(*) + 9) // 10] AS p90_duration_mins,
    list_sort(list(fare_amount))[(count(*) + 1) // 2] AS median_fare
FROM history_silver
WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
GROUP BY PULocationID, DOLocationID
