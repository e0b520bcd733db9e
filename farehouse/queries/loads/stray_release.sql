-- Strays leave the quarantine, and add the trips that no punctual row reported.
WITH placed AS (
    SELECT *, date_trunc('month', pickup) = file_month AS is_timely FROM combined_judged
)
SELECT
    pickup_month,
    count(*) FILTER (is_valid AND NOT is_timely) AS released_rows,
    count(DISTINCT surrogate_key) FILTER (is_valid)
        - count(DISTINCT surrogate_key) FILTER (is_valid AND is_timely) AS inserted_rows,
    count(*) FILTER (is_rejected) AS quarantine_rows,
    count(DISTINCT surrogate_key) FILTER (is_valid) AS silver_rows
FROM placed
GROUP BY pickup_month
