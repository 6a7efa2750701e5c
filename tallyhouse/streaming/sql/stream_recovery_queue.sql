-- uses: event_payload_parse, distinct_events
SELECT
    e.event_id, e.object_id AS transaction_id, e.customer_id, e.event_created_at AS failed_at,
    p.code AS failure_code, recovery_action,
    CASE
        WHEN reasons.failure_code IS NULL THEN 'review'
        WHEN failure_recoverability IN ('high', 'medium') THEN 'recover'
        ELSE 'drop'
    END AS route
FROM distinct_events AS e
JOIN (
    SELECT event_id, lower(trim(failure_code, $white_space)) AS code FROM event_payload_parse
) AS p ON p.event_id = e.event_id
LEFT JOIN failure_reasons AS reasons ON reasons.failure_code = p.code
WHERE e.event_type = 'payment_intent.payment_failed'
