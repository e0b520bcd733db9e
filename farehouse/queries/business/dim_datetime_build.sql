-- Every date from the first pickup to the last dropoff.
WITH days AS (
    SELECT unnest(generate_series(min(pickup_date), max(dropoff), INTERVAL 1 DAY))::DATE AS date_id
    FROM history_silver
)
SELECT
    date_id,
    year(date_id)::INT AS year,
    month(date_id)::INT AS month,
    week(date_id)::INT AS week_of_year,
    dayname(date_id) AS day_of_week,
    isodow(date_id) >= 6 AS is_weekend
FROM days
