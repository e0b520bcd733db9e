-- The trip ends whose zone has no borough.
WITH ends AS (
    SELECT
        unnest(['pickup', 'dropoff']) AS trip_end,
        unnest([PULocationID, DOLocationID]) AS id,
        pickup_date
    FROM history_silver
)
SELECT
    trip_end,
    id AS LocationID,
    CASE
        WHEN id IS NULL THEN 'null_id'
        WHEN zones.LocationID IS NULL THEN 'not_in_lookup'
        ELSE 'no_borough'
    END AS cause,
    count(*) AS trip_count,
    min(pickup_date) AS first_date,
    max(pickup_date) AS last_date
FROM ends LEFT JOIN zones ON zones.LocationID = id
WHERE Borough IS NULL
GROUP BY trip_end, id, cause
