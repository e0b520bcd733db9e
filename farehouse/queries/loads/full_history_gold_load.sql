-- Both marts over April's months from April alone and the other months of history.
WITH stored AS (
    FROM april_silver
    UNION ALL BY NAME
    FROM history_silver ANTI JOIN april_silver USING (pickup_month)
)
SELECT
    'daily_metrics' AS mart,
    pickup_date,
    NULL::VARCHAR AS valid_pu_borough,
    NULL::INT AS pickup_hour,
    count(*) AS total_trips,
    sum(total_cents) / 100 AS total_revenue,
    ((200 * sum(fare_cents) + sum(mile_hundredths)) // nullif(2 * sum(mile_hundredths), 0)) / 100
        AS avg_fare_per_mile
FROM stored
GROUP BY pickup_date
UNION ALL BY NAME
SELECT
    'tip_rates' AS mart,
    valid_pu_borough,
    pickup_hour,
    sign(sum(tip_cents)) * sign(sum(total_cents)) * (
        (20000 * abs(sum(tip_cents)) + abs(sum(total_cents))) // nullif(2 * abs(sum(total_cents)), 0)
    ) / 100 AS tip_rate_pct
FROM stored
GROUP BY valid_pu_borough, pickup_hour
