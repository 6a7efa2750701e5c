-- uses: stg_transactions, stg_merchants
WITH marked AS (
    SELECT
        *,
        status = 'succeeded' AS paid,
        status = 'requires_payment_method' AS declined,
        transaction_id IN (SELECT transaction_id FROM raw_refunds) AS refunded,
        transaction_id IN (SELECT transaction_id FROM raw_disputes) AS disputed,
        transaction_id IN (SELECT transaction_id FROM raw_disputes WHERE dispute_status = 'lost')
            AS lost
    FROM stg_transactions
),
days AS (
    SELECT
        transaction_date, merchant_id, currency,
        count(*) AS total_transactions,
        count(*) FILTER (paid OR declined) AS eligible_payment_attempts,
        count(*) FILTER (paid) AS successful_transactions,
        count(*) FILTER (declined) AS failed_transactions,
        count(*) FILTER (status = 'canceled') AS canceled_transactions,
        count(*) FILTER (status = 'requires_action') AS requires_action_transactions,
        count(*) FILTER (status = 'processing') AS processing_transactions,
        sum(if(paid OR declined, amount, 0))::DECIMAL(28, 2) AS attempted_payment_value,
        sum(if(paid, amount, 0))::DECIMAL(28, 2) AS successful_payment_value,
        sum(if(declined, amount, 0))::DECIMAL(28, 2) AS failed_payment_value,
        count(*) FILTER (paid AND refunded) AS refunded_transactions,
        count(*) FILTER (paid AND disputed) AS disputed_transactions,
        count(*) FILTER (paid AND lost) AS lost_dispute_transactions
    FROM marked
    GROUP BY ALL
)
SELECT
    transaction_date AS metric_date, merchant_id, merchant_name_token, mcc, merchant_category,
    merchant_country, merchant_tier, risk_category, settlement_currency, account_status,
    onboarding_date, days.* EXCLUDE (transaction_date, merchant_id),
    (100000 * successful_transactions // nullif(eligible_payment_attempts, 0) + 5) // 10 / 100
        AS merchant_authorization_rate_pct,
    (100000 * refunded_transactions // nullif(successful_transactions, 0) + 5) // 10 / 100
        AS merchant_refund_rate_pct,
    (100000 * disputed_transactions // nullif(successful_transactions, 0) + 5) // 10 / 100
        AS merchant_dispute_rate_pct,
    (100000 * lost_dispute_transactions // nullif(successful_transactions, 0) + 5) // 10 / 100
        AS merchant_lost_dispute_rate_pct
FROM days LEFT JOIN stg_merchants USING (merchant_id)
