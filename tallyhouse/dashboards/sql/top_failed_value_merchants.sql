-- uses: stg_transactions, stg_merchants
WITH totals AS (
    SELECT
        currency, merchant_id,
        (sum(amount) FILTER (status != 'succeeded'))::DECIMAL(28, 2) AS failed_payment_value,
        count(*) FILTER (status != 'succeeded') AS failed_transactions,
        count(*) AS eligible_payment_attempts,
        100 * count(*) FILTER (status = 'succeeded') / count(*) AS authorization_rate_pct
    FROM stg_transactions
    WHERE status IN ('succeeded', 'requires_payment_method')
    GROUP BY 1, 2
    HAVING failed_transactions > 0
)
SELECT
    currency,
    (row_number() OVER (PARTITION BY currency ORDER BY failed_payment_value DESC, merchant_id))::INT
        AS "position",
    merchant_id, merchant_name_token, merchant_tier, totals.* EXCLUDE (currency, merchant_id)
FROM totals LEFT JOIN stg_merchants USING (merchant_id)
QUALIFY "position" <= 10
