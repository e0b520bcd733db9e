-- The daily mart that a full rebuild would give after April is merged.
WITH merged AS (
    SELECT *, true AS in_batch FROM april_silver
    UNION ALL
    SELECT *, false FROM history_silver ANTI JOIN april_silver USING (surrogate_key)
)
SELECT
    pickup_date,
    count(*) AS total_trips,
    sum(total_cents) / 100 AS total_revenue,
    ((200 * sum(fare_cents) + sum(mile_hundredths)) // nullif(2 * sum(mile_hundredths), 0)) / 100
        AS avg_fare_per_mile,
    bool_or(in_batch) AS refreshed
FROM merged
GROUP BY pickup_date
