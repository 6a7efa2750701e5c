-- uses: stg_transactions, stg_refunds, stg_disputes, stg_merchants, stg_customers
-- uses: int_transaction_refunds, int_transaction_disputes, int_transactions_failure
-- uses: int_transactions_customer_daily, dashboard_source_check, raw_full_load
-- uses: dim_customer, dim_merchant, dim_date, fact_transactions
SELECT 'raw' AS layer, table_name AS model, row_count FROM raw_full_load
UNION ALL SELECT 'raw', 'failure_reasons', count(*) FROM failure_reasons
UNION ALL SELECT 'staging', 'stg_transactions', count(*) FROM stg_transactions
UNION ALL SELECT 'staging', 'stg_refunds', count(*) FROM stg_refunds
UNION ALL SELECT 'staging', 'stg_disputes', count(*) FROM stg_disputes
UNION ALL SELECT 'staging', 'stg_merchants', count(*) FROM stg_merchants
UNION ALL SELECT 'staging', 'stg_customers', count(*) FROM stg_customers
UNION ALL SELECT 'intermediate', 'int_transaction_refunds', count(*) FROM int_transaction_refunds
UNION ALL SELECT 'intermediate', 'int_transaction_disputes', count(*) FROM int_transaction_disputes
UNION ALL SELECT 'intermediate', 'int_transactions_failure', count(*) FROM int_transactions_failure
UNION ALL SELECT 'intermediate', 'int_transactions_customer_daily', count(*)
FROM int_transactions_customer_daily
UNION ALL SELECT 'mart', mart, row_count FROM dashboard_source_check
UNION ALL SELECT 'mart', 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'mart', 'dim_merchant', count(*) FROM dim_merchant
UNION ALL SELECT 'mart', 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'mart', 'fact_transactions', count(*) FROM fact_transactions
