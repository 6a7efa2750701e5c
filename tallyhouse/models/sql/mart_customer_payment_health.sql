-- uses: int_transactions_customer_daily
SELECT
    today.customer_id, today.transaction_date,
    today.daily_failure_count AS failure_count,
    today.daily_success_count AS successful_payment_count,
    sum(past.daily_attempt_count)::BIGINT AS rolling_30d_attempt_count,
    sum(past.daily_success_count)::BIGINT AS rolling_30d_success_count,
    sum(past.daily_failure_count)::BIGINT AS rolling_30d_failure_count,
    sum(past.daily_failure_count) >= 2 AS is_repeat_failure_customer,
    sum(past.daily_success_count) = 0 AS no_recent_success_flag
FROM int_transactions_customer_daily AS today
JOIN int_transactions_customer_daily AS past
    ON past.customer_id = today.customer_id
    AND today.transaction_date - past.transaction_date BETWEEN 0 AND 29
GROUP BY 1, 2, 3, 4
