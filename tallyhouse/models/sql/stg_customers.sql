SELECT
    customer_id, customer_unique_id,
    r.data_version::BIGINT AS data_version,
    trim(r.customer_name_token, $white_space) AS customer_name_token,
    upper(trim(COLUMNS(['home_country', 'preferred_currency']), $white_space)),
    lower(trim(COLUMNS('_segment$|^risk_level$|^account_status$'), $white_space)),
    make_timestamp(r.customer_since_date // 1000)::DATE AS customer_since_date,
    make_timestamp(COLUMNS(['record_created_at', 'record_last_updated']) // 1000),
    lower(trim(r.source_system, $white_space)) AS source_system
FROM raw_customers AS r
