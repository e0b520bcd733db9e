-- Each vendor's day joined to its seven days before.
WITH days AS (
    SELECT VendorID, pickup_date, count(*) AS n, count(*) FILTER (is_rejected) AS bad
    FROM combined_judged
    WHERE pickup IS NOT NULL
    GROUP BY VendorID, pickup_date
)
SELECT
    today.VendorID,
    today.pickup_date,
    today.n AS row_count,
    today.bad AS rejected_rows,
    today.bad / today.n AS reject_rate,
    sum(earlier.bad) / sum(earlier.n) AS baseline_rate,
    (today.bad >= 5 AND today.bad * sum(earlier.n) > 3 * sum(earlier.bad) * today.n) IS TRUE AS alert
FROM days AS today
LEFT JOIN days AS earlier
    ON earlier.VendorID IS NOT DISTINCT FROM today.VendorID
    AND today.pickup_date - earlier.pickup_date BETWEEN 1 AND 7
GROUP BY today.VendorID, today.pickup_date, today.n, today.bad
