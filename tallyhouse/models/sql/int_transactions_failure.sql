-- uses: stg_transactions
SELECT
    transaction_id, merchant_id, customer_id, transaction_date, transaction_created_at, amount,
    currency, merchant_country, issuer_country, is_cross_border, payment_method_type, card_brand,
    card_funding, failure_code, failure_category, failure_recoverability, recovery_action
FROM stg_transactions LEFT JOIN failure_reasons USING (failure_code)
WHERE status = 'requires_payment_method'
