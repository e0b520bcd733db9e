-- The routes with at least two thousandths of their delivery's rows.
SELECT
    file_month, PULocationID, DOLocationID,
    count(*) AS estimated_rows,
    (sum(count(*)) OVER (PARTITION BY file_month))::BIGINT AS delivery_rows
FROM combined_raw
WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
GROUP BY file_month, PULocationID, DOLocationID
QUALIFY estimated_rows * 500 >= delivery_rows
