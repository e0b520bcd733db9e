-- Each key with a row inside the 14-day horizon is passed on once. April finds the clock at the
-- last delivery month of history.
WITH clocked AS (
    SELECT *, file_month AS clock FROM history_judged
    UNION ALL BY NAME
    SELECT *, greatest(file_month, (SELECT max(file_month) FROM trips)) AS clock FROM april_judged
),
arrived AS (
    SELECT *, is_valid AND clock - pickup_date > 14 AS is_late, is_valid AND NOT is_late AS is_timely
    FROM clocked
)
SELECT
    pickup_month,
    count(*) AS bronze_rows,
    count(DISTINCT surrogate_key) FILTER (is_timely) AS unique_trips,
    count(*) FILTER (is_rejected) AS invalid_rows,
    count(*) FILTER (is_late) AS too_late_rows,
    count(*) FILTER (is_timely) - unique_trips AS duplicate_rows
FROM arrived
GROUP BY pickup_month
