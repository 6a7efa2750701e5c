SELECT
    merchant_id, mcc,
    try_cast(r.processing_fee_pct::VARCHAR AS DECIMAL(38, 9)) AS processing_fee_pct,
    r.data_version::BIGINT AS data_version,
    trim(r.merchant_name_token, $white_space) AS merchant_name_token,
    lower(trim(r.merchant_category, $white_space)) AS merchant_category,
    upper(trim(r.merchant_country, $white_space)) AS merchant_country,
    lower(trim(COLUMNS(['merchant_tier', 'risk_category']), $white_space)),
    upper(trim(r.settlement_currency, $white_space)) AS settlement_currency,
    lower(trim(r.account_status, $white_space)) AS account_status,
    make_timestamp(r.onboarding_date // 1000)::DATE AS onboarding_date,
    make_timestamp(COLUMNS(['record_created_at', 'record_last_updated']) // 1000),
    lower(trim(r.source_system, $white_space)) AS source_system
FROM raw_merchants AS r
