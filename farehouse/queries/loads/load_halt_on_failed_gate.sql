-- Without the fare rule, each key's least fare survives and meets the fare gate.
WITH relaxed AS (
    SELECT *, distance_ok AND duration_ok AND order_ok AND date_ok AND payment_ok AS passes
    FROM april_judged
),
batch AS (
    SELECT surrogate_key, pickup_month, min(fare_amount) AS fare
    FROM relaxed
    WHERE passes
    GROUP BY surrogate_key, pickup_month
),
counts AS (
    SELECT
        (SELECT count(*) FROM batch WHERE fare <= 0) AS violations,
        (SELECT count(*) FROM relaxed WHERE passes IS NOT TRUE) AS quarantine_rows,
        (SELECT count(*) FROM history_silver) AS history_rows,
        (SELECT count(*) FROM batch) AS batch_rows,
        (SELECT count(*) FROM history_silver ANTI JOIN batch USING (pickup_month)) AS spared_rows
)
SELECT
    violations > 0 AS halted,
    violations,
    quarantine_rows,
    if(halted, history_rows, batch_rows + spared_rows) AS silver_rows,
    if(halted, history_rows, batch_rows) AS gold_trips
FROM counts
