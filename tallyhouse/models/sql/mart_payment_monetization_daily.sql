-- uses: stg_transactions, int_transaction_refunds
SELECT
    transaction_date AS metric_date, currency,
    count(*) AS total_transactions,
    count(*) FILTER (status = 'succeeded') AS successful_transactions,
    count(*) FILTER (status = 'requires_payment_method') AS requires_payment_method_transactions,
    count(*) FILTER (status = 'requires_action') AS requires_action_transactions,
    count(*) FILTER (status = 'canceled') AS canceled_transactions,
    count(*) FILTER (status = 'processing') AS processing_transactions,
    successful_transactions / total_transactions AS transaction_success_rate,
    sum(amount)::DECIMAL(28, 2) AS transaction_volume,
    sum(if(status = 'succeeded', amount, 0))::DECIMAL(28, 2) AS successful_payment_volume,
    sum(if(status = 'requires_payment_method', amount, 0))::DECIMAL(28, 2)
        AS requires_payment_method_volume,
    sum(if(status = 'requires_action', amount, 0))::DECIMAL(28, 2) AS requires_action_volume,
    sum(if(status = 'canceled', amount, 0))::DECIMAL(28, 2) AS canceled_payment_volume,
    sum(if(status = 'processing', amount, 0))::DECIMAL(28, 2) AS processing_payment_volume,
    coalesce(sum(refunded_amount), 0)::DECIMAL(28, 2) AS refund_volume
FROM stg_transactions LEFT JOIN int_transaction_refunds USING (transaction_id)
GROUP BY 1, 2
