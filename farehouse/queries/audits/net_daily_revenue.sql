-- Each trip is reversed, superseded by a higher total of its ride, or counted.
WITH marked AS (
    SELECT
        *,
        coalesce(total_cents, 0) AS cents,
        EXISTS (
            FROM combined_judged AS reversal
            WHERE reversal.pickup = trip.pickup
                AND reversal.dropoff = trip.dropoff
                AND reversal.VendorID IS NOT DISTINCT FROM trip.VendorID
                AND reversal.PULocationID IS NOT DISTINCT FROM trip.PULocationID
                AND reversal.DOLocationID IS NOT DISTINCT FROM trip.DOLocationID
                AND reversal.fare_cents = -trip.fare_cents
                AND reversal.total_cents IS NOT DISTINCT FROM -trip.total_cents
        ) AS is_reversed
    FROM combined_silver AS trip
),
ranked AS (
    SELECT
        *,
        NOT is_reversed AND 1 = row_number() OVER (
            PARTITION BY VendorID, pickup, dropoff, PULocationID, DOLocationID
            ORDER BY is_reversed, total_cents DESC NULLS LAST
        ) AS is_counted
    FROM marked
)
SELECT
    pickup_date,
    count(*) AS gross_trips,
    count(*) FILTER (is_reversed) AS reversed_trips,
    count(*) FILTER (NOT is_reversed AND NOT is_counted) AS superseded_trips,
    count(*) FILTER (is_counted) AS net_trips,
    sum(cents) / 100 AS gross_revenue,
    sum(if(is_reversed, cents, 0)) / 100 AS reversed_revenue,
    sum(if(is_reversed OR is_counted, 0, cents)) / 100 AS superseded_revenue,
    sum(if(is_counted, cents, 0)) / 100 AS net_revenue
FROM ranked
GROUP BY pickup_date
