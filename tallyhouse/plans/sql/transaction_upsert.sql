WITH survivors AS (
    SELECT *, bool_or(is_stored) OVER (PARTITION BY transaction_id) AS was_known
    FROM (
        SELECT *, true AS is_stored FROM raw_transactions
        UNION ALL SELECT *, false FROM transaction_updates
    )
    QUALIFY 1 = row_number() OVER (
        PARTITION BY transaction_id ORDER BY data_version DESC NULLS LAST, is_stored DESC
    )
)
SELECT
    transaction_id, merchant_id,
    make_timestamp(s.transaction_created_at // 1000) AS transaction_created_at,
    make_timestamp(s.transaction_created_at // 1000)::DATE AS transaction_date,
    (amount_minor * if(s.currency = 'JPY', 1.00, 0.01))::DECIMAL(18, 2) AS amount,
    upper(trim(s.currency, $white_space)) AS currency,
    lower(trim(COLUMNS(['status', 'failure_code']), $white_space)),
    s.data_version::BIGINT AS data_version,
    CASE WHEN is_stored THEN 'kept' WHEN was_known THEN 'updated' ELSE 'inserted' END
        AS merge_action
FROM survivors AS s
