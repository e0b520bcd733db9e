-- Trips beyond three times, or a third of, their route's median fare.
WITH usual AS (
    SELECT PULocationID, DOLocationID, list_sort(list(fare_cents))[(count(*) + 1) // 2] AS cents
    FROM history_silver
    GROUP BY PULocationID, DOLocationID
    HAVING count(*) >= 5
)
SELECT
    surrogate_key, PULocationID, DOLocationID, fare_amount,
    cents / 100 AS median_fare,
    if(fare_cents > cents, 'high', 'low') AS direction
FROM history_silver JOIN usual USING (PULocationID, DOLocationID)
WHERE fare_cents > 3 * cents OR 3 * fare_cents < cents
