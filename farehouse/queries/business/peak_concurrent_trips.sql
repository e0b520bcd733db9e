-- One running count over all starts, ends and midnights.
WITH changes AS (
    SELECT
        unnest([pickup, dropoff, dropoff::DATE::TIMESTAMP]) AS moment,
        unnest([1, -1, 0]) AS change
    FROM history_silver
),
levels AS (
    SELECT moment, (sum(sum(change)) OVER (ORDER BY moment))::BIGINT AS under_way
    FROM changes
    GROUP BY moment
)
SELECT
    moment::DATE AS service_date,
    max(under_way) AS peak_trips,
    first(moment ORDER BY under_way DESC, moment) AS peak_time
FROM levels
WHERE under_way > 0
GROUP BY service_date
