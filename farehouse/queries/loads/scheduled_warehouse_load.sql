-- After each run, a key's row comes from the last delivery loaded so far that has a valid one.
WITH delivered AS (
    SELECT 1 AS found_in, * FROM history_judged
    UNION ALL BY NAME
    SELECT 2 AS found_in, * FROM april_judged
    UNION ALL BY NAME
    SELECT 3 AS found_in, * FROM may_judged
),
so_far AS (
    SELECT *, is_valid AND 1 = row_number() OVER (
        PARTITION BY run_no, is_valid, surrogate_key
        ORDER BY found_in DESC, file_month DESC, fare_amount
    ) AS is_stored
    FROM delivered
    JOIN (VALUES (1), (2), (3)) AS runs(run_no) ON found_in <= run_no
)
SELECT
    run_no,
    pickup_month,
    count(*) FILTER (is_rejected) AS quarantine_rows,
    count(*) FILTER (is_stored) AS silver_rows,
    silver_rows AS fact_rows,
    coalesce(sum(fare_cents) FILTER (is_stored), 0) / 100 AS fact_fare,
    silver_rows AS gold_trips,
    coalesce(sum(total_cents) FILTER (is_stored), 0) / 100 AS gold_revenue
FROM so_far
GROUP BY run_no, pickup_month
