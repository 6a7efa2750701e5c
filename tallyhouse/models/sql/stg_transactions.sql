SELECT
    transaction_id, customer_id, merchant_id, payment_method_id, amount_minor, cardholder_present,
    mcc, is_cross_border, risk_score, processing_time_ms,
    r.data_version::BIGINT AS data_version,
    make_timestamp(r.transaction_created_at // 1000) AS transaction_created_at,
    make_timestamp(r.transaction_created_at // 1000)::DATE AS transaction_date,
    (amount_minor * if(r.currency = 'JPY', 1.00, 0.01))::DECIMAL(18, 2) AS amount,
    upper(trim(r.currency, $white_space)) AS currency,
    lower(trim(COLUMNS(['payment_method_type', 'card_brand', 'card_funding']), $white_space)),
    lower(trim(r.authorization_method, $white_space)) AS authorization_method,
    upper(trim(COLUMNS(['merchant_country', 'issuer_country']), $white_space)),
    lower(trim(COLUMNS(['capture_method', 'status', 'failure_code']), $white_space)),
    make_timestamp(COLUMNS(['record_created_at', 'record_last_updated']) // 1000),
    lower(trim(r.source_system, $white_space)) AS source_system
FROM raw_transactions AS r
