WITH versions AS (
    SELECT
        merchant_id, valid_from,
        {
            merchant_tier: lower(trim(merchant_tier, $white_space)),
            risk_category: lower(trim(risk_category, $white_space)),
            processing_fee_pct: try_cast(processing_fee_pct::VARCHAR AS DECIMAL(38, 9)),
            account_status: lower(trim(account_status, $white_space))
        } AS tracked
    FROM (
        SELECT *, NULL::TIMESTAMP AS valid_from FROM raw_merchants
        UNION ALL
        SELECT *, make_timestamp(record_last_updated // 1000) FROM merchant_updates
        WHERE record_last_updated IS NOT NULL
    )
    QUALIFY 1 = row_number() OVER (PARTITION BY merchant_id, valid_from ORDER BY data_version DESC)
),
changes AS (
    SELECT * FROM versions
    QUALIFY tracked IS DISTINCT FROM
        lag(tracked) OVER (PARTITION BY merchant_id ORDER BY valid_from NULLS FIRST)
)
SELECT
    merchant_id, (row_number() OVER in_order)::INT AS version_number, valid_from,
    lead(valid_from) OVER in_order AS valid_to, valid_to IS NULL AS is_current, tracked.*
FROM changes
WINDOW in_order AS (PARTITION BY merchant_id ORDER BY valid_from NULLS FIRST)
