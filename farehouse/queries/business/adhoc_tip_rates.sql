-- The tip rates of both tables as one batch.
SELECT
    valid_pu_borough,
    pickup_hour,
    sign(sum(tip_cents)) * sign(sum(total_cents)) * (
        (20000 * abs(sum(tip_cents)) + abs(sum(total_cents))) // nullif(2 * abs(sum(total_cents)), 0)
    ) / 100 AS tip_rate_pct
FROM combined_silver
GROUP BY ALL
