-- The lake with and without the delivery of March.
WITH ranked AS (
    SELECT *, file_month = DATE '2024-03-01' AS is_withdrawn, row_number() OVER (
        PARTITION BY is_valid, surrogate_key
        ORDER BY file_month DESC, fare_amount
    ) AS place
    FROM combined_judged
),
keys AS (
    SELECT
        pickup_date,
        arg_min(is_withdrawn, place) AS was_withdrawn,
        arg_min(fare_cents, place) FILTER (NOT is_withdrawn) AS fare_cents_after
    FROM ranked
    WHERE is_valid
    GROUP BY pickup_date, surrogate_key
),
counted AS (
    FROM keys
    UNION ALL BY NAME
    SELECT pickup_date, is_rejected AND NOT is_withdrawn AS is_quarantined FROM ranked
)
SELECT
    pickup_date,
    count(*) FILTER (was_withdrawn AND fare_cents_after IS NULL) AS removed_trips,
    count(fare_cents_after) FILTER (was_withdrawn) AS restored_trips,
    count(fare_cents_after) AS silver_rows,
    coalesce(sum(fare_cents_after), 0) / 100 AS total_fare,
    silver_rows AS gold_trips,
    count(*) FILTER (is_quarantined) AS quarantine_rows
FROM counted
GROUP BY pickup_date
