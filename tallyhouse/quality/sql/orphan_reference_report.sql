WITH held(child_table, child_column, missing_value) AS (
    SELECT 'raw_payment_methods', 'customer_id', customer_id FROM raw_payment_methods
    UNION ALL SELECT 'raw_transactions', 'customer_id', customer_id FROM raw_transactions
    UNION ALL SELECT 'raw_transactions', 'merchant_id', merchant_id FROM raw_transactions
    UNION ALL
    SELECT 'raw_transactions', 'payment_method_id', payment_method_id FROM raw_transactions
    UNION ALL SELECT 'raw_refunds', 'transaction_id', transaction_id FROM raw_refunds
    UNION ALL SELECT 'raw_disputes', 'transaction_id', transaction_id FROM raw_disputes
    UNION ALL SELECT 'raw_events', 'customer_id', customer_id FROM raw_events
    UNION ALL SELECT 'raw_events', 'merchant_id', merchant_id FROM raw_events
    UNION ALL SELECT 'raw_events', 'transaction_id', transaction_id FROM raw_events
),
known(child_column, missing_value) AS (
    SELECT 'customer_id', customer_id FROM raw_customers
    UNION ALL SELECT 'merchant_id', merchant_id FROM raw_merchants
    UNION ALL SELECT 'payment_method_id', payment_method_id FROM raw_payment_methods
    UNION ALL SELECT 'transaction_id', transaction_id FROM raw_transactions
)
SELECT held.*, count(*) AS orphan_rows
FROM held ANTI JOIN known USING (child_column, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL
