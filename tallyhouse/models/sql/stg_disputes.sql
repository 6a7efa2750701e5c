SELECT
    dispute_id, transaction_id, amount_minor, currency, dispute_reason, dispute_status,
    r.data_version::BIGINT AS data_version,
    source_system,
    make_timestamp(COLUMNS('_at$|^record_last_updated$') // 1000)
FROM raw_disputes AS r
