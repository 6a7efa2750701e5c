-- uses: stg_transactions
SELECT
    merchant_id, count(*) AS transaction_count,
    min(transaction_date) AS first_date, max(transaction_date) AS last_date,
    last_date - first_date + 1 AS span_days,
    transaction_count / span_days AS avg_daily_transactions,
    count(*) FILTER (status = 'succeeded') / count(*) AS authorization_rate
FROM stg_transactions
GROUP BY ROLLUP (merchant_id)
HAVING count(*) > 0
