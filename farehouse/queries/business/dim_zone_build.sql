-- Every listed or used zone id.
WITH ids AS (
    SELECT LocationID FROM zones
    UNION
    SELECT unnest([PULocationID, DOLocationID]) FROM history_silver
)
SELECT LocationID, coalesce(Borough, 'Unknown') AS Borough, Zone, service_zone
FROM ids LEFT JOIN zones USING (LocationID)
WHERE LocationID IS NOT NULL
