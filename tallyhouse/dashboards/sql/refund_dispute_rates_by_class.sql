-- uses: mart_merchant_health
WITH totals AS (
    SELECT
        dimension, segment,
        sum(COLUMNS('^(successful|refunded|disputed|lost_dispute)_transactions$'))::BIGINT
    FROM (
        SELECT 'merchant_category' AS dimension, merchant_category AS segment, *
        FROM mart_merchant_health
        UNION ALL SELECT 'merchant_tier', merchant_tier, * FROM mart_merchant_health
    )
    GROUP BY 1, 2
)
SELECT
    *,
    100 * refunded_transactions / nullif(successful_transactions, 0) AS refund_rate_pct,
    100 * disputed_transactions / nullif(successful_transactions, 0) AS dispute_rate_pct,
    100 * lost_dispute_transactions / nullif(successful_transactions, 0) AS lost_dispute_rate_pct
FROM totals
