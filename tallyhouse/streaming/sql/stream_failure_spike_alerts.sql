-- uses: distinct_events
SELECT
    merchant_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS resolved,
    count(*) FILTER (event_type = 'payment_intent.payment_failed') AS failed,
    failed / resolved AS failure_rate
FROM (
    SELECT
        merchant_id, event_type,
        time_bucket(INTERVAL 15 MINUTE, event_created_at) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM distinct_events
    WHERE merchant_id IS NOT NULL
        AND event_type IN ('payment_intent.succeeded', 'payment_intent.payment_failed')
)
GROUP BY 1, 2
HAVING failed >= 5 AND 2 * failed >= resolved
