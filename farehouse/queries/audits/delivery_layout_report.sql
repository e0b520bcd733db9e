-- Only May's layout differs, and only its two columns that became doubles can lose values.
WITH changes (column_name, change, found) AS (
    VALUES
        ('store_and_fwd_flag', 'missing', NULL),
        ('cordon_fee', 'added', 'double'),
        ('airport_fee', 'renamed', 'Airport_Fee'),
        ('rate_code', 'retyped', 'int'),
        ('passenger_count', 'retyped', 'double'),
        ('payment_type', 'retyped', 'double'),
        ('fare_amount', 'retyped', 'decimal(12,2)'),
        ('tip_amount', 'retyped', 'decimal(12,2)'),
        ('total_amount', 'retyped', 'decimal(12,2)')
),
unfit AS (
    FROM (UNPIVOT trips_may ON passenger_count, payment_type INTO NAME column_name VALUE sent)
    WHERE sent != floor(sent) OR abs(sent) >= 2 ** 63
)
SELECT 'trips_may' AS delivery, column_name, change, found, count(sent) AS lost_values
FROM changes LEFT JOIN unfit USING (column_name)
GROUP BY ALL
