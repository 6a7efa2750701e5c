SELECT
    table_name, id,
    make_timestamp(created_at // 1000)::DATE AS own_day,
    make_timestamp(record_created_at // 1000)::DATE AS recorded_day
FROM (
    SELECT 'raw_transactions', transaction_id, transaction_created_at, record_created_at
    FROM raw_transactions
    UNION ALL SELECT 'raw_refunds', refund_id, refund_created_at, record_created_at FROM raw_refunds
    UNION ALL
    SELECT 'raw_disputes', dispute_id, dispute_created_at, record_created_at FROM raw_disputes
    UNION ALL SELECT 'raw_events', event_id, event_created_at, record_created_at FROM raw_events
) AS delivered(table_name, id, created_at, record_created_at)
