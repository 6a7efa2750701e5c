SELECT
    refund_id, transaction_id, currency, refund_reason, refund_status,
    r.data_version::BIGINT AS data_version,
    source_system,
    make_timestamp(r.refund_created_at // 1000) AS refund_created_at,
    make_timestamp(r.refund_created_at // 1000)::DATE AS refund_date,
    (amount_minor * if(currency = 'JPY', 1.00, 0.01))::DECIMAL(18, 2) AS refund_amount,
    make_timestamp(COLUMNS(['record_created_at', 'record_last_updated']) // 1000)
FROM raw_refunds AS r
