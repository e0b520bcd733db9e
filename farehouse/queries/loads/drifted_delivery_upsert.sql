-- May's trips replace or join those of April, which have no cordon fee.
SELECT
    pickup_month,
    count(*) AS row_count,
    count(*) FILTER (april.pickup IS NULL) AS inserted_rows,
    count(*) FILTER (april.pickup = may.pickup) AS replaced_rows,
    sum(coalesce(may.fare_cents, april.fare_cents)) / 100 AS total_fare,
    sum(round(may.cordon_fee * 100)::BIGINT) / 100 AS total_cordon_fee
FROM april_silver AS april FULL JOIN may_silver AS may USING (surrogate_key, pickup_month)
GROUP BY pickup_month
