-- Rows per fare that breaks the fare rule.
SELECT fare_cents / 100 AS count_invalid_fare, count(*) AS qty
FROM history_judged
WHERE NOT fare_ok
GROUP BY fare_cents
