SELECT
    payment_method_id, customer_id,
    lower(trim(COLUMNS(['payment_method_type', 'card_brand', 'card_funding']), $white_space)),
    upper(trim(r.issuer_country, $white_space)) AS issuer_country,
    card_fingerprint_token,
    lower(trim(COLUMNS(['wallet_type', 'bank_network', 'method_status']), $white_space)),
    make_timestamp(COLUMNS(['created_at', 'record_last_updated']) // 1000),
    lower(trim(r.source_system, $white_space)) AS source_system
FROM raw_payment_methods AS r
