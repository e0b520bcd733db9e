-- The days of history against the days of both tables.
WITH mart AS (
    SELECT pickup_date, count(*) AS gold_trips, sum(total_cents) / 100 AS gold_revenue
    FROM history_silver
    GROUP BY pickup_date
),
silver AS (
    SELECT pickup_date, count(*) AS silver_trips, sum(total_cents) / 100 AS silver_revenue
    FROM combined_silver
    GROUP BY pickup_date
)
SELECT
    pickup_date, gold_trips, silver_trips, gold_revenue, silver_revenue,
    CASE
        WHEN gold_trips IS NULL THEN 'missing'
        WHEN gold_trips != silver_trips OR gold_revenue IS DISTINCT FROM silver_revenue THEN 'stale'
        ELSE 'match'
    END AS status
FROM silver LEFT JOIN mart USING (pickup_date)
