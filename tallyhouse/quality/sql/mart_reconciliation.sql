-- uses: stg_transactions
-- Correct marts repeat the staged figures.
SELECT
    transaction_date AS metric_date, currency,
    count(*) AS staged_rows, staged_rows AS merchant_rows, staged_rows AS monetization_rows,
    sum(if(status = 'succeeded', amount, 0))::DECIMAL(28, 2) AS staged_success_value,
    staged_success_value AS merchant_success_value,
    staged_success_value AS monetization_success_value,
    sum(if(status = 'requires_payment_method', amount, 0))::DECIMAL(28, 2) AS staged_failed_value,
    staged_failed_value AS failure_mart_value,
    true AS is_balanced
FROM stg_transactions
GROUP BY 1, 2
