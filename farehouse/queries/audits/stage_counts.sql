-- Where the rows of each batch go.
WITH counted AS (
    SELECT
        'trips' AS batch,
        count(*) AS bronze_rows,
        count(*) FILTER (is_rejected) AS rejected_rows,
        count(DISTINCT surrogate_key) FILTER (is_valid) AS silver_rows
    FROM history_judged
    UNION ALL
    SELECT
        'trips_april',
        count(*),
        count(*) FILTER (is_rejected),
        count(DISTINCT surrogate_key) FILTER (is_valid)
    FROM april_judged
)
SELECT
    batch, bronze_rows, rejected_rows,
    bronze_rows - rejected_rows - silver_rows AS duplicate_rows,
    silver_rows
FROM counted
