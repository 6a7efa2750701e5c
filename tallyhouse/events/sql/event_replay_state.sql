-- uses: payment_steps
SELECT
    transaction_id,
    last(
        CASE stage
            WHEN 'created' THEN 'requires_confirmation'
            WHEN 'payment_failed' THEN 'requires_payment_method'
            ELSE stage
        END
        ORDER BY event_created_at, stage_rank
    ) AS status,
    min(event_created_at) AS first_event_at, max(event_created_at) AS last_event_at,
    count(*) AS event_count, bool_or(stage = 'created') AS has_created
FROM payment_steps
GROUP BY 1
