-- The zones that each zone reaches along main destinations, in either direction.
WITH RECURSIVE flows AS (
    SELECT PULocationID AS origin, DOLocationID AS destination, count(*) AS trips
    FROM history_silver
    WHERE PULocationID != DOLocationID
    GROUP BY ALL
),
mains AS (
    SELECT origin, first(destination ORDER BY trips DESC, destination) AS main_destination
    FROM flows
    GROUP BY origin
),
ties(here, there) AS (FROM mains UNION SELECT main_destination, origin FROM mains),
reach(id, other) AS (
    SELECT unnest([origin, destination]), unnest([origin, destination]) FROM flows
    UNION
    SELECT id, there FROM reach JOIN ties ON here = other
)
SELECT id AS LocationID, main_destination, min(other) AS catchment_id, count(*) AS catchment_zones
FROM reach LEFT JOIN mains ON origin = id
GROUP BY id, main_destination
