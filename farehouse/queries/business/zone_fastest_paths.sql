-- Chains of links, extended for as long as one gets faster or, at the same cost, shorter.
WITH RECURSIVE links AS (
    SELECT
        PULocationID AS origin,
        DOLocationID AS destination,
        list_sort(list(trip_seconds))[(count(*) + 1) // 2] AS seconds
    FROM history_silver
    WHERE PULocationID != DOLocationID
    GROUP BY PULocationID, DOLocationID
    HAVING count(*) >= 3
),
best(from_zone, to_zone, cost) USING KEY (from_zone, to_zone) AS (
    SELECT origin, destination, [seconds, 1] FROM links
    UNION ALL
    SELECT chain.from_zone, destination, min([chain.cost[1] + seconds, chain.cost[2] + 1])
    FROM best AS chain
    JOIN links ON origin = chain.to_zone AND destination != chain.from_zone
    LEFT JOIN recurring.best AS known
        ON known.from_zone = chain.from_zone AND known.to_zone = destination
    WHERE known.cost IS NULL OR [chain.cost[1] + seconds, chain.cost[2] + 1] < known.cost
    GROUP BY chain.from_zone, destination
)
SELECT from_zone, to_zone, cost[1] AS travel_seconds, cost[2]::INT AS hops FROM best
