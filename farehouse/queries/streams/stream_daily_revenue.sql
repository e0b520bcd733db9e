-- Each valid key counted once on its pickup date.
SELECT pickup_date, count(*) AS total_trips, sum(total_cents) / 100 AS total_revenue
FROM (SELECT DISTINCT surrogate_key, pickup_date, total_cents FROM combined_judged WHERE is_valid)
GROUP BY ALL
