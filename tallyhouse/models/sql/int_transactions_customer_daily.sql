-- uses: stg_transactions
SELECT
    customer_id, transaction_date,
    count(*) AS daily_attempt_count,
    count(*) FILTER (status = 'succeeded') AS daily_success_count,
    daily_attempt_count - daily_success_count AS daily_failure_count
FROM stg_transactions
WHERE status IN ('succeeded', 'requires_payment_method')
GROUP BY customer_id, transaction_date
