-- Statistics of each required column per delivery.
WITH numbers AS (
    SELECT
        file_month,
        epoch(tpep_pickup_datetime) AS tpep_pickup_datetime,
        epoch(tpep_dropoff_datetime) AS tpep_dropoff_datetime,
        COLUMNS('^(VendorID|PULocationID|DOLocationID|payment_type)$')::DOUBLE,
        trip_distance, fare_amount, tip_amount, total_amount
    FROM combined_raw
)
SELECT
    file_month,
    column_name,
    count(*) AS row_count,
    count(*) - count(reading) AS null_count,
    count(DISTINCT reading) AS distinct_count,
    min(reading) AS min_value,
    max(reading) AS max_value
FROM numbers UNPIVOT INCLUDE NULLS (reading FOR column_name IN (COLUMNS(* EXCLUDE (file_month))))
GROUP BY file_month, column_name
