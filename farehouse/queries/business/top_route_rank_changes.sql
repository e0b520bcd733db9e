-- The first ten routes of every month, joined to the month before.
WITH ranked AS (
    SELECT
        date_trunc('month', pickup) AS month, PULocationID, DOLocationID,
        count(*) AS trips,
        row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, PULocationID, DOLocationID)
            AS rank
    FROM combined_silver
    GROUP BY 1, 2, 3
)
SELECT
    strftime(latest.month, '%Y-%m') AS pickup_month,
    latest.rank,
    latest.PULocationID,
    latest.DOLocationID,
    latest.trips AS trip_count,
    earlier.rank AS previous_rank,
    earlier.trips AS previous_count
FROM ranked AS latest
LEFT JOIN ranked AS earlier
    ON earlier.month + INTERVAL 1 MONTH = latest.month
    AND earlier.PULocationID IS NOT DISTINCT FROM latest.PULocationID
    AND earlier.DOLocationID IS NOT DISTINCT FROM latest.DOLocationID
WHERE latest.rank <= 10
