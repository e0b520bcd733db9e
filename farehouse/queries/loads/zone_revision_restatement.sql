-- Trips by their borough in the current and in the revised lookup.
WITH revised AS (SELECT LocationID, min(Borough) AS Borough FROM zones_revised GROUP BY LocationID)
SELECT
    valid_pu_borough AS old_borough,
    coalesce(Borough, 'Unknown') AS new_borough,
    count(*) AS trip_count,
    sum(total_cents) / 100 AS total_revenue
FROM history_silver LEFT JOIN revised ON LocationID = PULocationID
GROUP BY old_borough, new_borough
