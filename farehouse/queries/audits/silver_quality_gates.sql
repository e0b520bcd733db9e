-- Each gate's violations among the raw rows and among their Silver.
WITH outcomes AS (
    SELECT 'raw' AS dataset, * FROM history_judged
    UNION ALL BY NAME
    SELECT 'silver' AS dataset, * FROM history_silver
    UNION ALL BY NAME
    -- A row of nulls violates nothing, and keeps an empty dataset in the report.
    SELECT unnest(['raw', 'silver']) AS dataset
),
counted AS (
    SELECT
        dataset,
        unnest([1, 2, 3, 4, 5, 6, 7]) AS gate_order,
        unnest(['null_key', 'duration', 'payment_type', 'fare', 'distance', 'trip_time', 'pre_2024'])
            AS gate,
        unnest([
            0,
            count(*) FILTER (NOT duration_ok),
            count(*) FILTER (NOT payment_ok),
            count(*) FILTER (NOT fare_ok),
            count(*) FILTER (NOT distance_ok),
            count(*) FILTER (NOT order_ok),
            count(*) FILTER (NOT date_ok)
        ]) AS violations
    FROM outcomes
    GROUP BY dataset
)
SELECT
    *,
    violations = 0 AS passed,
    violations > 0 AND violations = sum(violations) OVER (PARTITION BY dataset ORDER BY gate_order)
        AS halts
FROM counted
