-- uses: stg_refunds
SELECT
    transaction_id, count(*) AS refund_count, sum(refund_amount)::DECIMAL(28, 2) AS refunded_amount
FROM stg_refunds
GROUP BY ALL
