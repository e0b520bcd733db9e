-- Each borough's day joined to its days of the month before.
WITH days AS (
    SELECT valid_pu_borough, pickup_date AS day, coalesce(sum(total_cents), 0) AS cents
    FROM history_silver
    GROUP BY ALL
)
SELECT
    valid_pu_borough,
    today.day AS pickup_date,
    today.cents / 100 AS revenue,
    sum(past.cents) FILTER (today.day - past.day < 7) / 100 AS revenue_7d,
    sum(past.cents) FILTER (month(past.day) = month(today.day)) / 100 AS month_to_date,
    today.cents / nullif(sum(past.cents) FILTER (today.day - past.day = 7), 0) AS week_ratio
FROM days AS today JOIN days AS past USING (valid_pu_borough)
WHERE today.day - past.day BETWEEN 0 AND 30
GROUP BY valid_pu_borough, today.day, today.cents
