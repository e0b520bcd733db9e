-- The ids that the revised lookup repeats, with their pickups.
WITH repeated AS (
    SELECT
        LocationID,
        count(*) AS listings,
        count(DISTINCT Borough) AS boroughs,
        (SELECT count(*) FROM history_silver WHERE PULocationID = LocationID) AS trip_count
    FROM zones_revised
    WHERE LocationID IS NOT NULL
    GROUP BY LocationID
    HAVING count(*) > 1
)
SELECT *, trip_count * (listings - 1) AS extra_rows FROM repeated
