-- April's months come from April alone, and are all that Gold holds.
SELECT
    pickup_month,
    count(*) AS row_count,
    sum(total_cents) / 100 AS total_revenue,
    count(*) AS gold_trips
FROM april_silver
GROUP BY pickup_month
UNION ALL
SELECT pickup_month, count(*), sum(total_cents) / 100, 0
FROM history_silver ANTI JOIN april_silver USING (pickup_month)
GROUP BY pickup_month
