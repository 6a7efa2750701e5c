-- uses: mart_merchant_health
WITH totals AS (
    SELECT
        merchant_id, merchant_name_token, merchant_category, merchant_tier, risk_category,
        sum(eligible_payment_attempts)::BIGINT AS attempts,
        sum(successful_transactions)::BIGINT AS successes,
        sum(refunded_transactions)::BIGINT AS refunded,
        sum(disputed_transactions)::BIGINT AS disputed
    FROM mart_merchant_health
    GROUP BY ALL
),
rates AS (
    SELECT
        *,
        successes / nullif(attempts, 0) AS authorization_rate,
        sum(successes) OVER peers / nullif(sum(attempts) OVER peers, 0) AS peer_authorization_rate,
        refunded / nullif(successes, 0) AS refund_rate,
        sum(refunded) OVER peers / nullif(sum(successes) OVER peers, 0) AS peer_refund_rate,
        disputed / nullif(successes, 0) AS dispute_rate,
        sum(disputed) OVER peers / nullif(sum(successes) OVER peers, 0) AS peer_dispute_rate
    FROM totals
    WINDOW peers AS (
        PARTITION BY merchant_category
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
)
SELECT
    *,
    [
        test.warning FOR test IN [
            {
                warning: 'low_authorization', n: attempts, p: peer_authorization_rate,
                excess: peer_authorization_rate - authorization_rate
            },
            {
                warning: 'many_disputes', n: successes, p: peer_dispute_rate,
                excess: dispute_rate - peer_dispute_rate
            },
            {
                warning: 'many_refunds', n: successes, p: peer_refund_rate,
                excess: refund_rate - peer_refund_rate
            }
        ]
        IF test.n >= 20 AND test.excess > 3 * sqrt(nullif(test.p * (1 - test.p), 0) / test.n)
    ] AS warnings
FROM rates
