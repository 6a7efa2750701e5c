-- uses: mart_customer_payment_health
SELECT
    transaction_date, count(*) AS active_customers,
    count(*) FILTER (is_repeat_failure_customer) AS repeat_failure_customers,
    count(*) FILTER (no_recent_success_flag) AS no_recent_success_customers,
    repeat_failure_customers / active_customers AS repeat_failure_rate,
    sum(rolling_30d_success_count) / sum(rolling_30d_attempt_count) AS rolling_success_rate
FROM mart_customer_payment_health
GROUP BY 1
