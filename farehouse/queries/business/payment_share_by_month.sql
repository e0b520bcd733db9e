-- Card and cash trips as percentages, rounded half up in whole numbers.
WITH counted AS (
    SELECT
        pickup_month,
        count(*) AS total_trips,
        count(*) FILTER (payment_type = 1) AS by_card,
        count(*) FILTER (payment_type = 2) AS in_cash
    FROM combined_silver
    GROUP BY ALL
)
SELECT
    pickup_month,
    total_trips,
    ((20000 * by_card + total_trips) // (2 * total_trips)) / 100 AS card_share_pct,
    ((20000 * in_cash + total_trips) // (2 * total_trips)) / 100 AS cash_share_pct
FROM counted
