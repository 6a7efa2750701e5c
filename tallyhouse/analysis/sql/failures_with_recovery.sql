-- uses: int_transactions_failure
SELECT
    *,
    (
        SELECT min(later.transaction_created_at) FROM stg_transactions AS later
        WHERE later.status = 'succeeded'
            AND later.customer_id = f.customer_id AND later.merchant_id = f.merchant_id
            AND later.currency = f.currency AND later.amount = f.amount
            AND later.transaction_created_at > f.transaction_created_at
            AND later.transaction_created_at <= f.transaction_created_at + INTERVAL 168 HOUR
    ) AS recovered_at
FROM (SELECT DISTINCT * FROM int_transactions_failure) AS f
