-- A stored trip is lost if the batch has its month but not its key.
WITH compared AS (
    SELECT
        pickup_month,
        history.pickup IS NOT NULL AS is_stored,
        april.pickup IS NOT NULL AS in_batch,
        april.pickup IS NULL AND pickup_month IN (SELECT pickup_month FROM april_silver) AS is_lost,
        history.total_cents
    FROM history_silver AS history
    FULL JOIN april_silver AS april USING (surrogate_key, pickup_month)
)
SELECT
    pickup_month,
    count(*) FILTER (is_stored) AS stored_rows,
    count(*) FILTER (in_batch) AS batch_rows,
    count(*) FILTER (NOT is_stored) AS new_rows,
    count(*) FILTER (is_lost) AS lost_rows,
    coalesce(sum(total_cents) FILTER (is_lost), 0) / 100 AS lost_revenue
FROM compared
GROUP BY pickup_month
