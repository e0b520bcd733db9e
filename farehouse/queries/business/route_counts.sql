-- Every route of every month, ranked.
SELECT
    pickup_month, PULocationID, DOLocationID,
    count(*) AS trip_count,
    row_number() OVER (
        PARTITION BY pickup_month ORDER BY count(*) DESC, PULocationID, DOLocationID
    ) AS rank
FROM history_silver
GROUP BY 1, 2, 3
