-- The keys that several valid rows share.
SELECT
    surrogate_key,
    count(*) AS copies,
    count(DISTINCT file_month) AS deliveries,
    count(DISTINCT (fare_cents, tip_cents, mile_hundredths, payment_type)) AS variants,
    count(DISTINCT (PULocationID, DOLocationID, VendorID)) > 1 AS collision,
    min(fare_amount) AS min_fare,
    max(fare_amount) AS max_fare
FROM combined_judged
WHERE is_valid
GROUP BY surrogate_key
HAVING copies > 1
