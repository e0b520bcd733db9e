-- A pickup falls in the window of its own half hour and in that of the one before.
WITH placed AS (
    SELECT
        PULocationID,
        surrogate_key,
        time_bucket(INTERVAL 30 MINUTE, pickup) - to_minutes(unnest([0, 30])) AS window_start
    FROM history_judged
    WHERE is_valid AND PULocationID IS NOT NULL
)
SELECT PULocationID, window_start, count(DISTINCT surrogate_key) AS trip_count
FROM placed
GROUP BY PULocationID, window_start
