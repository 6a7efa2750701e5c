-- uses: stg_transactions
SELECT
    transaction_id, customer_id, merchant_id, payment_method_id, transaction_date,
    transaction_created_at, amount, currency, payment_method_type, card_brand, card_funding,
    cardholder_present, authorization_method, mcc, merchant_country, issuer_country,
    is_cross_border, capture_method, status, failure_code, risk_score,
    -- The risk buckets with their upper bounds.
    CASE
        WHEN risk_score < 0.2 THEN 'low'
        WHEN risk_score < 0.5 THEN 'medium'
        WHEN risk_score < 0.8 THEN 'high'
        ELSE 'very_high'
    END AS risk_bucket,
    processing_time_ms,
    (status = 'succeeded')::INT AS is_successful,
    1 - is_successful AS is_failed
FROM stg_transactions
WHERE status != 'processing'
