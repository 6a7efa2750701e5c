-- uses: distinct_payments
WITH gaps AS (
    SELECT
        customer_id, merchant_id, status, transaction_created_at AS tried_at,
        tried_at - INTERVAL 5 MINUTE > lag(transaction_created_at) OVER (
            PARTITION BY customer_id, merchant_id ORDER BY transaction_created_at
        ) AS follows_gap
    FROM distinct_payments
    WHERE status IN ('succeeded', 'requires_payment_method')
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (follows_gap) OVER (PARTITION BY customer_id, merchant_id ORDER BY tried_at)
            AS burst_number
    FROM gaps
)
SELECT
    customer_id, merchant_id, min(tried_at) AS burst_start, max(tried_at) AS burst_end,
    count(*) AS attempts, count(*) FILTER (status != 'succeeded') AS failures,
    failures / attempts AS failure_rate
FROM numbered
GROUP BY customer_id, merchant_id, burst_number
HAVING failures >= 5 AND 2 * failures >= attempts
