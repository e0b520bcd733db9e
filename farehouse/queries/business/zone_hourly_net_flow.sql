-- Departures and arrivals per zone and hour, summed through the day.
WITH moves AS (
    SELECT PULocationID AS LocationID, date_trunc('hour', pickup) AS hour_start, -1 AS taxis
    FROM history_silver
    UNION ALL
    SELECT DOLocationID, date_trunc('hour', dropoff), 1 FROM history_silver
)
SELECT
    LocationID,
    hour_start,
    count(*) FILTER (taxis < 0) AS pickups,
    count(*) FILTER (taxis > 0) AS dropoffs,
    sum(taxis)::BIGINT AS net_inflow,
    (sum(sum(taxis)) OVER (PARTITION BY LocationID, hour_start::DATE ORDER BY hour_start))::BIGINT
        AS day_net_inflow
FROM moves
WHERE LocationID IS NOT NULL
GROUP BY LocationID, hour_start
