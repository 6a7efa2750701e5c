-- uses: distinct_events
SELECT
    object_id AS transaction_id, event_id, event_created_at, event_type[16:] AS stage,
    list_position(
        ['created', 'processing', 'requires_action', 'payment_failed', 'canceled', 'succeeded'],
        stage
    ) AS stage_rank
FROM distinct_events
WHERE starts_with(event_type, 'payment_intent.') AND stage_rank IS NOT NULL
