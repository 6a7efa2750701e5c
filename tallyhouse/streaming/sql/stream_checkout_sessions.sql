-- uses: distinct_events
WITH gaps AS (
    SELECT
        customer_id, event_type, event_created_at,
        event_created_at - INTERVAL 30 MINUTE
            > lag(event_created_at) OVER (PARTITION BY customer_id ORDER BY event_created_at)
            AS follows_gap
    FROM distinct_events
    WHERE customer_id IS NOT NULL AND starts_with(event_type, 'payment_intent.')
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (follows_gap) OVER (PARTITION BY customer_id ORDER BY event_created_at)
            AS session_number
    FROM gaps
)
SELECT
    customer_id, min(event_created_at) AS session_start, max(event_created_at) AS session_end,
    count(*) AS event_count,
    count(*) FILTER (event_type = 'payment_intent.created') AS attempts,
    count(*) FILTER (event_type = 'payment_intent.payment_failed') AS failures,
    count(*) FILTER (event_type = 'payment_intent.succeeded') AS successes,
    failures > 0 AND successes = 0 AS is_abandoned
FROM numbered
GROUP BY customer_id, session_number
