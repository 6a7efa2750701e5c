-- uses: mart_merchant_health
WITH segments AS (
    SELECT
        *,
        unnest(['platform', 'merchant_tier', 'risk_category', 'merchant_id']) AS dimension,
        unnest(['all', merchant_tier, risk_category, merchant_id]) AS segment
    FROM mart_merchant_health
), weeks AS (
    SELECT
        dimension, segment, currency, metric_date - dayofweek(metric_date)::INT AS week_start,
        sum(eligible_payment_attempts)::BIGINT AS eligible_payment_attempts,
        sum(successful_transactions)::BIGINT AS successful_transactions,
        sum(refunded_transactions)::BIGINT AS refunded_transactions,
        sum(disputed_transactions)::BIGINT AS disputed_transactions,
        sum(lost_dispute_transactions)::BIGINT AS lost_dispute_transactions,
        sum(successful_payment_value)::DECIMAL(28, 2) AS successful_payment_value,
        sum(failed_payment_value)::DECIMAL(28, 2) AS failed_payment_value
    FROM segments
    GROUP BY 1, 2, 3, 4
), rated AS (
    SELECT
        *,
        100 * successful_transactions / nullif(eligible_payment_attempts, 0)
            AS authorization_rate_pct,
        100 * refunded_transactions / nullif(successful_transactions, 0) AS refund_rate_pct,
        100 * disputed_transactions / nullif(successful_transactions, 0) AS dispute_rate_pct,
        100 * lost_dispute_transactions / nullif(successful_transactions, 0)
            AS lost_dispute_rate_pct
    FROM weeks
)
SELECT own.*, earlier.authorization_rate_pct AS previous_authorization_rate_pct
FROM rated AS own LEFT JOIN rated AS earlier
    ON earlier.dimension = own.dimension AND earlier.segment IS NOT DISTINCT FROM own.segment
    AND earlier.currency IS NOT DISTINCT FROM own.currency
    AND earlier.week_start = own.week_start - 7
