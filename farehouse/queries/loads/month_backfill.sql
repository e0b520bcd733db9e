-- April replaces its months, and then March is rebuilt from both tables.
WITH overwritten AS (
    SELECT pickup_month, fare_cents, total_cents FROM april_silver
    UNION ALL
    SELECT pickup_month, fare_cents, total_cents
    FROM history_silver ANTI JOIN april_silver USING (pickup_month)
),
repaired AS (
    SELECT * FROM overwritten WHERE pickup_month != '2024-03'
    UNION ALL
    SELECT pickup_month, fare_cents, total_cents FROM combined_silver WHERE pickup_month = '2024-03'
)
SELECT
    pickup_month,
    (SELECT count(*) FROM overwritten WHERE pickup_month = repaired.pickup_month) AS rows_before,
    count(*) AS rows_after,
    sum(fare_cents) / 100 AS total_fare,
    sum(total_cents) / 100 AS total_revenue
FROM repaired
GROUP BY pickup_month
