-- uses: stg_transactions, stg_customers
WITH attempts AS (
    SELECT
        customer_id, transaction_created_at, status = 'succeeded' AS paid,
        DATE '2026-09-30' - transaction_date AS age,
        max(transaction_created_at) FILTER (status = 'succeeded') OVER (PARTITION BY customer_id)
            AS latest
    FROM stg_transactions
    WHERE age >= 0 AND status IN ('succeeded', 'requires_payment_method')
)
SELECT
    customer_id, customer_segment, account_status,
    count(*) FILTER (age < 30 AND NOT paid) AS failures_30d,
    count(*) FILTER (age < 30 AND paid) AS successes_30d,
    failures_30d >= 2 AS is_repeat_failure,
    failures_30d >= 1 AND successes_30d = 0 AS no_recent_success,
    max(latest) AS last_success_at,
    count(*) FILTER (latest IS NULL OR transaction_created_at > latest) AS failure_streak
FROM attempts LEFT JOIN stg_customers USING (customer_id)
GROUP BY 1, 2, 3
HAVING is_repeat_failure OR no_recent_success
