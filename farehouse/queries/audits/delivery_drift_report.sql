-- Half the summed difference between the bins' shares of history and of April.
WITH features AS (
    SELECT ['payment_type', 'pickup_hour', 'PULocationID', 'fare_amount', 'trip_distance'] AS list
),
binned AS (
    SELECT
        is_batch,
        unnest((SELECT list FROM features)) AS feature,
        unnest([payment_type, pickup_hour, PULocationID, fare_cents // 500, mile_hundredths // 100])
            AS bin
    FROM (SELECT false AS is_batch, * FROM history_silver UNION ALL SELECT true, * FROM april_silver)
),
shares AS (
    SELECT
        feature,
        count(*) FILTER (NOT is_batch) / (SELECT nullif(count(*), 0) FROM history_silver) AS history,
        count(*) FILTER (is_batch) / (SELECT nullif(count(*), 0) FROM april_silver) AS batch
    FROM binned
    GROUP BY feature, bin
)
SELECT
    feature,
    count(*) FILTER (history > 0) AS history_bins,
    count(*) FILTER (batch > 0) AS batch_bins,
    sum(abs(history - batch)) / 2 AS drift
FROM (SELECT unnest(list) AS feature FROM features) LEFT JOIN shares USING (feature)
GROUP BY feature
