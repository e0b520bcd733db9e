-- Each valid row's total against the sum of its charges.
WITH judged AS (
    SELECT
        *,
        total_cents - round(
            100 * list_sum([fare_amount, extra, tip_amount, tolls_amount, airport_fee])
        )::BIGINT AS gap
    FROM combined_judged
    WHERE is_valid AND total_amount IS NOT NULL
)
SELECT
    file_month,
    VendorID,
    count(*) AS row_count,
    count(*) FILTER (gap > 0) AS rows_above,
    count(*) FILTER (gap < 0) AS rows_below,
    coalesce(sum(gap) FILTER (gap > 0), 0) / 100 AS amount_above,
    coalesce(sum(-gap) FILTER (gap < 0), 0) / 100 AS amount_below
FROM judged
GROUP BY file_month, VendorID
