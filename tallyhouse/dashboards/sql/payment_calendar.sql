-- uses: fact_transactions, dim_date
SELECT
    coalesce(calendar_date, transaction_date) AS calendar_date,
    dim_date.* EXCLUDE (calendar_date),
    count(transaction_id) AS attempts,
    count(*) FILTER (status = 'succeeded') AS successful_transactions,
    avg(is_successful) AS authorization_rate
FROM dim_date FULL JOIN fact_transactions ON transaction_date = calendar_date
GROUP BY ALL
