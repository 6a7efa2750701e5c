-- uses: payment_steps
SELECT
    c.transaction_id, created_at, coalesce(o.stage, 'timeout') AS outcome,
    o.event_created_at AS outcome_at,
    epoch_us(o.event_created_at) - epoch_us(created_at) AS latency_us
FROM (
    SELECT transaction_id, min(event_created_at) AS created_at
    FROM payment_steps WHERE stage = 'created' GROUP BY 1
) AS c
LEFT JOIN payment_steps AS o
    ON o.transaction_id = c.transaction_id
    AND o.stage IN ('succeeded', 'payment_failed', 'canceled')
    AND o.event_created_at BETWEEN created_at AND created_at + INTERVAL 15 MINUTE
QUALIFY 1 = row_number() OVER (
    PARTITION BY c.transaction_id ORDER BY o.event_created_at, o.event_id
)
