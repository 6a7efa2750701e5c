-- uses: event_replay_state, distinct_payments
SELECT
    coalesce(p.transaction_id, e.transaction_id) AS transaction_id,
    CASE
        WHEN e.transaction_id IS NULL THEN 'no_events'
        WHEN p.transaction_id IS NULL THEN 'no_transaction'
        WHEN p.status IS DISTINCT FROM e.status THEN 'status_differs'
        WHEN NOT has_created THEN 'no_created_event'
    END AS finding,
    p.status AS table_status, e.status AS log_status
FROM distinct_payments AS p FULL JOIN event_replay_state AS e ON e.transaction_id = p.transaction_id
WHERE finding IS NOT NULL
