-- The first ten routes of every month.
SELECT
    pickup_month,
    row_number() OVER (
        PARTITION BY pickup_month ORDER BY count(*) DESC, PULocationID, DOLocationID
    ) AS rank,
    PULocationID, DOLocationID,
    count(*) AS trip_count
FROM combined_silver
GROUP BY 1, 3, 4
QUALIFY rank <= 10
