-- A key is inserted by the first delivery, in load order, that has it.
WITH runs AS (
    SELECT 1 AS run_no, * FROM history_judged UNION ALL SELECT 2, * FROM april_judged
),
ordered AS (
    SELECT
        *,
        1 = rank() OVER (PARTITION BY surrogate_key, is_rejected ORDER BY run_no, file_month)
            AS is_first
    FROM runs
)
SELECT
    run_no,
    file_month,
    count(*) AS bronze_rows,
    count(*) FILTER (is_rejected) AS rejected_rows,
    count(DISTINCT surrogate_key) FILTER (is_valid AND is_first) AS inserted_rows,
    count(DISTINCT surrogate_key) FILTER (is_valid AND NOT is_first) AS replaced_rows
FROM ordered
GROUP BY run_no, file_month
