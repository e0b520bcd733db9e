-- The traffic between boroughs that a full rebuild would give after April is merged.
WITH merged AS (
    FROM april_silver
    UNION ALL
    FROM history_silver ANTI JOIN april_silver USING (surrogate_key)
)
SELECT
    valid_pu_borough AS pickup_borough,
    coalesce(zones.Borough, 'Unknown') AS dropoff_borough,
    isodow(pickup) >= 6 AS is_weekend,
    count(*) AS trip_count,
    count(*) FILTER (dropoff::DATE > pickup_date) AS overnight_trips,
    sum(total_cents) / 100 AS total_revenue,
    avg(trip_seconds) / 60 AS avg_duration_mins
FROM merged LEFT JOIN zones ON zones.LocationID = DOLocationID
GROUP BY ALL
