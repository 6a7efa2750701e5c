-- uses: mart_card_auth_rates_daily, mart_customer_payment_health, mart_merchant_health
-- uses: mart_payment_failure_opportunity, mart_payment_monetization_daily
-- uses: dim_customer, dim_merchant, dim_date, fact_transactions
SELECT *, violations = 0 AS passed
FROM (
    SELECT 'mart_card_auth_rates_daily', name, 'not_null', value
    FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS([
            'transaction_date', 'merchant_country', 'payment_method_type', 'card_brand', 'currency'
        ])) FROM mart_card_auth_rates_daily
    ) ON COLUMNS(*))
    UNION ALL SELECT 'mart_customer_payment_health', name, 'not_null', value
    FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(['customer_id', 'transaction_date']))
        FROM mart_customer_payment_health
    ) ON COLUMNS(*))
    UNION ALL SELECT 'mart_payment_failure_opportunity', name, 'not_null', value
    FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS([
            'transaction_date', 'merchant_country', 'payment_method_type', 'currency',
            'failure_code', 'failure_category', 'failure_recoverability'
        ])) FROM mart_payment_failure_opportunity
    ) ON COLUMNS(*))
    UNION ALL SELECT 'mart_merchant_health', name, 'not_null', value
    FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(['metric_date', 'merchant_id', 'currency']))
        FROM mart_merchant_health
    ) ON COLUMNS(*))
    UNION ALL SELECT 'mart_payment_monetization_daily', name, 'not_null', value
    FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(['metric_date', 'currency']))
        FROM mart_payment_monetization_daily
    ) ON COLUMNS(*))
    UNION ALL SELECT 'fact_transactions', name, 'not_null', value
    FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS([
            'transaction_id', 'customer_id', 'merchant_id', 'transaction_date'
        ])) FROM fact_transactions
    ) ON COLUMNS(*))
    UNION ALL SELECT 'dim_customer', 'customer_id', 'not_null', count(*) - count(customer_id)
    FROM dim_customer
    UNION ALL SELECT 'dim_merchant', 'merchant_id', 'not_null', count(*) - count(merchant_id)
    FROM dim_merchant
    UNION ALL SELECT 'dim_date', 'calendar_date', 'not_null', count(*) - count(calendar_date)
    FROM dim_date
    UNION ALL SELECT 'dim_customer', 'customer_id', 'unique', count(*)
    FROM (SELECT 1 FROM dim_customer GROUP BY customer_id HAVING count(customer_id) > 1)
    UNION ALL SELECT 'dim_merchant', 'merchant_id', 'unique', count(*)
    FROM (SELECT 1 FROM dim_merchant GROUP BY merchant_id HAVING count(merchant_id) > 1)
    UNION ALL SELECT 'dim_date', 'calendar_date', 'unique', count(*)
    FROM (SELECT 1 FROM dim_date GROUP BY calendar_date HAVING count(calendar_date) > 1)
    UNION ALL SELECT 'fact_transactions', 'transaction_id', 'unique', count(*)
    FROM (SELECT 1 FROM fact_transactions GROUP BY transaction_id HAVING count(transaction_id) > 1)
    UNION ALL SELECT 'fact_transactions', 'customer_id', 'relationships', count(customer_id)
    FROM fact_transactions ANTI JOIN dim_customer USING (customer_id)
    UNION ALL SELECT 'fact_transactions', 'merchant_id', 'relationships', count(merchant_id)
    FROM fact_transactions ANTI JOIN dim_merchant USING (merchant_id)
    UNION ALL SELECT 'fact_transactions', 'transaction_date', 'relationships', count(*)
    FROM fact_transactions ANTI JOIN dim_date ON calendar_date = transaction_date
) AS checks(model, column_name, check_type, violations)
