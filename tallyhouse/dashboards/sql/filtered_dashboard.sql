-- uses: stg_transactions, stg_merchants, stg_customers, int_transaction_refunds
WITH described AS (
    SELECT
        stg_transactions.*, merchant_tier, risk_category, merchant_category, customer_segment,
        refunded_amount, failure_recoverability
    FROM stg_transactions
    LEFT JOIN stg_merchants USING (merchant_id)
    LEFT JOIN stg_customers USING (customer_id)
    LEFT JOIN int_transaction_refunds USING (transaction_id)
    LEFT JOIN failure_reasons USING (failure_code)
), selected AS (
    SELECT 'everything' AS selection, * FROM described
    UNION ALL SELECT 'last_week', * FROM described
    WHERE transaction_date BETWEEN DATE '2026-09-20' AND DATE '2026-09-26'
    UNION ALL SELECT 'focus', * FROM described
    WHERE strftime(transaction_date, '%Y-%m') = '2026-09' AND currency IN ('EUR', 'USD')
        AND merchant_tier IN ('growth', 'enterprise') AND risk_category IN ('medium', 'high')
), segments AS (
    SELECT
        *,
        unnest([
            'transaction_date', 'status', 'merchant_country', 'card_brand', 'payment_method_type',
            'failure_code', 'merchant_category', 'customer_segment'
        ]) AS dimension,
        unnest([
            transaction_date::VARCHAR, status, merchant_country, card_brand, payment_method_type,
            failure_code, merchant_category, customer_segment
        ]) AS segment,
        if(status = 'requires_payment_method', amount, 0) AS lost
    FROM selected
)
SELECT
    selection, currency, dimension, segment, count(*) AS attempts,
    count(*) FILTER (status = 'succeeded') AS successful,
    successful / attempts AS success_rate,
    sum(if(status = 'succeeded', amount, 0))::DECIMAL(28, 2) AS successful_value,
    sum(lost)::DECIMAL(28, 2) AS failed_value,
    sum(if(failure_recoverability IN ('high', 'medium'), lost, 0))::DECIMAL(28, 2)
        AS recoverable_value,
    coalesce(sum(refunded_amount), 0)::DECIMAL(28, 2) AS refund_volume
FROM segments
GROUP BY 1, 2, 3, 4
