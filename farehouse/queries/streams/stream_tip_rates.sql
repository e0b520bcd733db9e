-- The tip rates of a Silver in which each key's latest delivery wins.
WITH winners AS (
    FROM combined_judged
    WHERE is_valid
    QUALIFY 1 = row_number() OVER (
        PARTITION BY surrogate_key
        ORDER BY file_month DESC, fare_amount, tip_amount, trip_distance, payment_type,
            PULocationID, DOLocationID
    )
)
SELECT
    coalesce(Borough, 'Unknown') AS valid_pu_borough,
    pickup_hour,
    sign(sum(tip_cents)) * sign(sum(total_cents)) * (
        (20000 * abs(sum(tip_cents)) + abs(sum(total_cents))) // nullif(2 * abs(sum(total_cents)), 0)
    ) / 100 AS tip_rate_pct
FROM winners LEFT JOIN zones ON LocationID = PULocationID
GROUP BY ALL
