-- uses: distinct_payments, merchant_history
SELECT
    transaction_id, p.merchant_id, h.version_number, h.merchant_tier AS tier_at_payment,
    h.risk_category AS risk_at_payment, h.processing_fee_pct AS fee_at_payment,
    latest.risk_category AS latest_risk
FROM distinct_payments AS p
LEFT JOIN merchant_history AS h
    ON h.merchant_id = p.merchant_id
    AND transaction_created_at >= coalesce(h.valid_from, '-infinity')
    AND transaction_created_at < coalesce(h.valid_to, 'infinity')
LEFT JOIN (SELECT * FROM merchant_history WHERE is_current) AS latest
    ON latest.merchant_id = p.merchant_id
