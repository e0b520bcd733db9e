-- Each delivery keeps only the trips of its own month.
WITH placed AS (
    SELECT *, date_trunc('month', pickup) = file_month AS is_timely FROM combined_judged
),
delivered AS (
    SELECT
        file_month,
        count(*) AS bronze_rows,
        count(*) FILTER (is_rejected) AS invalid_rows,
        count(*) FILTER (is_valid AND NOT is_timely) AS stray_rows
    FROM placed
    GROUP BY file_month
),
kept AS (
    SELECT file_month, count(*) AS trips, sum(total_cents) / 100 AS total_revenue
    FROM (
        SELECT DISTINCT file_month, surrogate_key, total_cents
        FROM placed
        WHERE is_valid AND is_timely
    )
    GROUP BY file_month
)
SELECT delivered.*, coalesce(trips, 0) AS silver_rows, total_revenue
FROM delivered LEFT JOIN kept USING (file_month)
