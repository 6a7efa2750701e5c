-- uses: transaction_upsert
SELECT
    transaction_date, currency, status,
    count(*) AS payments, sum(amount)::DECIMAL(28, 2) AS total_amount
FROM transaction_upsert
GROUP BY 1, 2, 3
