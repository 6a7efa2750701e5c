-- uses: stg_transactions
SELECT
    transaction_date, merchant_country, payment_method_type, card_brand, currency,
    count(*) AS eligible_transactions,
    count(*) FILTER (status = 'succeeded') AS successful_transactions,
    count(*) FILTER (status != 'succeeded') AS failed_transactions,
    (100000 * successful_transactions // eligible_transactions + 5) // 10 / 100
        AS authorization_rate,
    sum(amount)::DECIMAL(28, 2) AS total_payment_volume,
    sum(if(status = 'succeeded', amount, 0))::DECIMAL(28, 2) AS successful_payment_volume
FROM stg_transactions
WHERE payment_method_type = 'card' AND status != 'processing'
GROUP BY 1, 2, 3, 4, 5
