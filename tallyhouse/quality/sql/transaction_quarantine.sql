-- uses: stg_transactions
SELECT
    transaction_id, copies,
    [reason FOR reason IN [
        if(length(currency) != 3, 'bad_currency', NULL),
        if(status IN (
            'succeeded', 'requires_payment_method', 'canceled', 'requires_action', 'processing'
        ), NULL, 'bad_status'),
        if(year(transaction_date) NOT BETWEEN 2025 AND 2030, 'date_outside_calendar', NULL),
        if(amount < 0, 'negative_amount', NULL),
        if(processing_time_ms < 0, 'negative_processing_time', NULL),
        if(risk_score < 0 OR risk_score > 1 OR isnan(risk_score), 'risk_out_of_range', NULL),
        if(has_customer, NULL, 'unknown_customer'),
        if(has_merchant, NULL, 'unknown_merchant')
    ] IF reason IS NOT NULL] AS reasons,
    len(reasons) = 0 AS is_clean
FROM (
    SELECT DISTINCT
        *,
        count(*) OVER (PARTITION BY transaction_id) AS copies,
        customer_id IN (SELECT customer_id FROM raw_customers) AS has_customer,
        merchant_id IN (SELECT merchant_id FROM raw_merchants) AS has_merchant
    FROM stg_transactions
)
