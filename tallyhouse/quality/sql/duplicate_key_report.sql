SELECT table_name, key_value, count(*) AS copies
FROM (
    SELECT 'raw_customers' AS table_name, customer_id AS key_value FROM raw_customers
    UNION ALL SELECT 'raw_merchants', merchant_id FROM raw_merchants
    UNION ALL SELECT 'raw_payment_methods', payment_method_id FROM raw_payment_methods
    UNION ALL SELECT 'raw_transactions', transaction_id FROM raw_transactions
    UNION ALL SELECT 'raw_refunds', refund_id FROM raw_refunds
    UNION ALL SELECT 'raw_disputes', dispute_id FROM raw_disputes
    UNION ALL SELECT 'raw_events', event_id FROM raw_events
)
GROUP BY 1, 2
HAVING copies > 1
