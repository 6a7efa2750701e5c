-- uses: stg_merchants
SELECT
    merchant_id, merchant_name_token, mcc, merchant_category, merchant_country, merchant_tier,
    risk_category, settlement_currency, processing_fee_pct, account_status, onboarding_date,
    account_status IS NOT DISTINCT FROM 'active' AS is_active,
    -- The fee bands with their lower bounds.
    CASE
        WHEN processing_fee_pct >= 0.03 THEN 'high'
        WHEN processing_fee_pct >= 0.02 THEN 'medium'
        ELSE 'low'
    END AS processing_fee_band
FROM stg_merchants
