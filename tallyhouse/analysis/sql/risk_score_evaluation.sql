-- uses: distinct_payments
WITH labeled AS (
    SELECT 'failure' AS target, *, status != 'succeeded' AS positive
    FROM distinct_payments WHERE status IN ('succeeded', 'requires_payment_method')
    UNION ALL SELECT 'dispute', *, transaction_id IN (SELECT transaction_id FROM raw_disputes)
    FROM distinct_payments WHERE status = 'succeeded'
),
-- Tied scores share the mean of their ranks.
ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM labeled
    WHERE risk_score BETWEEN 0 AND 1 AND NOT isnan(risk_score)
    WINDOW by_score AS (PARTITION BY target, payment_method_type ORDER BY risk_score)
)
SELECT
    target, payment_method_type, count(*) AS cases, count(*) FILTER (positive) AS positives,
    (sum(mean_rank) FILTER (positive) - positives * (positives + 1) / 2)
        / nullif(positives * (cases - positives), 0) AS auc,
    avg(risk_score) FILTER (positive) AS positive_mean_score,
    avg(risk_score) FILTER (NOT positive) AS negative_mean_score
FROM ranked
GROUP BY 1, 2
