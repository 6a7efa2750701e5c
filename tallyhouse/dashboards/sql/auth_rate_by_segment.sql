-- uses: fact_transactions
WITH cards AS (SELECT * FROM fact_transactions WHERE payment_method_type = 'card')
SELECT
    dimension, segment, count(*) AS eligible_transactions,
    count(*) FILTER (status = 'succeeded') AS successful_transactions,
    100 * successful_transactions / eligible_transactions AS authorization_rate
FROM (
    SELECT 'merchant_country' AS dimension, merchant_country AS segment, status FROM cards
    UNION ALL SELECT 'card_brand', card_brand, status FROM cards
    UNION ALL SELECT 'payment_method_type', payment_method_type, status FROM fact_transactions
)
GROUP BY 1, 2
