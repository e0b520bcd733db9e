-- The daily figures of history.
SELECT
    pickup_date,
    count(*) AS total_trips,
    sum(total_cents) / 100 AS total_revenue,
    ((200 * sum(fare_cents) + sum(mile_hundredths)) // nullif(2 * sum(mile_hundredths), 0)) / 100
        AS avg_fare_per_mile
FROM history_silver
GROUP BY pickup_date
