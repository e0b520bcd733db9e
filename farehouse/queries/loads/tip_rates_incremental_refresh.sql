-- The tip mart that a full rebuild would give after April is merged.
WITH merged AS (
    FROM april_silver
    UNION ALL
    FROM history_silver ANTI JOIN april_silver USING (surrogate_key)
),
sums AS (
    SELECT valid_pu_borough, pickup_hour, sum(tip_cents) AS tips, sum(total_cents) AS totals
    FROM merged
    GROUP BY ALL
)
SELECT
    valid_pu_borough,
    pickup_hour,
    sign(tips) * sign(totals) * ((20000 * abs(tips) + abs(totals)) // nullif(2 * abs(totals), 0))
        / 100 AS tip_rate_pct
FROM sums
