-- uses: distinct_payments
WITH charges AS (
    SELECT
        transaction_id, lag(transaction_id) OVER in_order AS previous_transaction_id,
        merchant_id, currency, amount,
        (epoch_us(transaction_created_at) - epoch_us(lag(transaction_created_at) OVER in_order))
            / 1e6 AS gap_seconds
    FROM distinct_payments
    WHERE status = 'succeeded' AND amount > 0
    WINDOW in_order AS (
        PARTITION BY payment_method_id, merchant_id, currency, amount
        ORDER BY transaction_created_at, transaction_id
    )
)
SELECT
    *,
    transaction_id IN (SELECT transaction_id FROM raw_refunds)
        OR previous_transaction_id IN (SELECT transaction_id FROM raw_refunds) AS is_refunded
FROM charges
WHERE gap_seconds <= 300
