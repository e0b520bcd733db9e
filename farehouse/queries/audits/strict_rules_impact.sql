-- Trips without distance or without a zone.
WITH flagged AS (
    SELECT *, trip_distance = 0 AS is_still, PULocationID IS NULL OR DOLocationID IS NULL AS is_lost
    FROM history_silver
)
SELECT
    pickup_month,
    count(*) AS total_trips,
    count(*) FILTER (is_still) AS zero_distance_trips,
    count(*) FILTER (is_lost) AS missing_zone_trips,
    count(*) FILTER (is_still OR is_lost) AS affected_trips,
    coalesce(sum(total_cents) FILTER (is_still OR is_lost), 0) / 100 AS affected_revenue
FROM flagged
GROUP BY pickup_month
