-- The stages of the {batch} batch: its raw rows, each row's outcome, and its Silver.
{batch}_raw AS (SELECT * FROM {source}),
{batch}_judged AS (
    SELECT
        *,
        tpep_pickup_datetime AS pickup,
        tpep_dropoff_datetime AS dropoff,
        pickup::DATE AS pickup_date,
        strftime(pickup, '%Y-%m') AS pickup_month,
        hour(pickup)::INT AS pickup_hour,
        date_diff('second', pickup, dropoff) AS trip_seconds,
        trip_seconds / 60 AS trip_duration_mins,
        round(fare_amount * 100)::BIGINT AS fare_cents,
        round(tip_amount * 100)::BIGINT AS tip_cents,
        round(total_amount * 100)::BIGINT AS total_cents,
        round(trip_distance * 100)::BIGINT AS mile_hundredths,
        fare_amount > 0 AS fare_ok,
        trip_distance BETWEEN 0 AND 100 AS distance_ok,
        trip_seconds BETWEEN 0 AND 300 * 60 AS duration_ok,
        dropoff > pickup AS order_ok,
        year(pickup) >= 2024 AS date_ok,
        payment_type BETWEEN 0 AND 6 AS payment_ok,
        fare_ok AND distance_ok AND duration_ok AND order_ok AND date_ok AND payment_ok AS is_valid,
        is_valid IS NOT TRUE AS is_rejected,
        -- From ten million on, a total is printed like 1.0E7.
        CASE
            WHEN abs(total_amount) >= 1e7
            THEN regexp_replace(printf('%.14E', total_amount), '(\.\d+?)0*E\+0*', '\1E')
            ELSE (total_cents / 100)::VARCHAR
        END AS total_text,
        md5(concat_ws('||', pickup, dropoff, PULocationID, DOLocationID, VendorID, total_text))
            AS surrogate_key
    FROM {batch}_raw
),
{batch}_silver AS (
    SELECT trip.*, coalesce(zones.Borough, 'Unknown') AS valid_pu_borough
    FROM {batch}_judged AS trip
    LEFT JOIN zones ON zones.LocationID = trip.PULocationID
    WHERE is_valid
    QUALIFY 1 = row_number() OVER (
        PARTITION BY surrogate_key
        ORDER BY fare_amount, tip_amount, trip_distance, payment_type, PULocationID, DOLocationID,
            passenger_count, rate_code, store_and_fwd_flag, extra, tolls_amount, airport_fee,
            trip_note, file_month
    )
)
