-- uses: stg_transactions
WITH counts AS (
    SELECT
        merchant_id,
        count(*) FILTER (age < 30) AS n, count(*) FILTER (age < 30 AND status = 'succeeded') AS s,
        count(*) FILTER (age >= 30) AS m, count(*) FILTER (age >= 30 AND status = 'succeeded') AS t
    FROM (SELECT *, DATE '2026-09-30' - transaction_date AS age FROM stg_transactions)
    WHERE age >= 0 AND status IN ('succeeded', 'requires_payment_method')
    GROUP BY 1
)
SELECT
    merchant_id, n AS recent_attempts, m AS earlier_attempts,
    s / nullif(n, 0) AS recent_rate, t / nullif(m, 0) AS earlier_rate,
    CASE
        WHEN n < 10 OR m < 10 THEN 'too_few'
        WHEN 10 * (t * n - s * m) >= n * m THEN 'deteriorating'
        WHEN 10 * (s * m - t * n) >= n * m THEN 'improving'
        ELSE 'stable'
    END AS trend
FROM counts
