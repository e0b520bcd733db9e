-- Totals at every depth of month, borough and payment type.
SELECT
    (3 - grouping(pickup_month) - grouping(valid_pu_borough) - grouping(payment_type))::INT AS depth,
    pickup_month, valid_pu_borough, payment_type,
    count(*) AS total_trips,
    sum(total_cents) / 100 AS total_revenue,
    sum(tip_cents) / 100 AS total_tips
FROM history_silver
GROUP BY ROLLUP (pickup_month, valid_pu_borough, payment_type)
HAVING total_trips > 0
