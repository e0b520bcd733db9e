-- A trip is new in the first delivery that has a valid row of it.
WITH sightings AS (
    SELECT *, min(file_month) OVER (PARTITION BY surrogate_key) AS first_seen
    FROM combined_judged
    WHERE is_valid
)
SELECT
    file_month,
    pickup_month,
    date_diff('month', pickup_date, file_month)::INT AS months_late,
    count(*) AS row_count,
    count(DISTINCT surrogate_key) FILTER (first_seen = file_month) AS new_trips,
    count(DISTINCT surrogate_key) FILTER (first_seen < file_month) AS resent_trips
FROM sightings
GROUP BY file_month, pickup_month, months_late
