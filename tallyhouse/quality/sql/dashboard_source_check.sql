-- uses: mart_card_auth_rates_daily, mart_customer_payment_health, mart_merchant_health
-- uses: mart_payment_failure_opportunity, mart_payment_monetization_daily
SELECT
    mart, coalesce(len(dates), 0) AS row_count, list_min(dates) AS first_date,
    list_max(dates) AS last_date, coalesce(list_unique(dates), 0)::BIGINT AS date_count
FROM (
    SELECT 'mart_card_auth_rates_daily', list(transaction_date) FROM mart_card_auth_rates_daily
    UNION ALL SELECT 'mart_customer_payment_health', list(transaction_date)
    FROM mart_customer_payment_health
    UNION ALL SELECT 'mart_merchant_health', list(metric_date) FROM mart_merchant_health
    UNION ALL SELECT 'mart_payment_failure_opportunity', list(transaction_date)
    FROM mart_payment_failure_opportunity
    UNION ALL SELECT 'mart_payment_monetization_daily', list(metric_date)
    FROM mart_payment_monetization_daily
) AS marts(mart, dates)
