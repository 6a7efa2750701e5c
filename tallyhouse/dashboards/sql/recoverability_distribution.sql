-- uses: mart_payment_failure_opportunity
WITH classes AS (
    SELECT
        currency, failure_recoverability,
        sum(failed_transaction_count)::BIGINT AS failed_transaction_count,
        sum(COLUMNS('_payment_value$'))::DECIMAL(28, 2)
    FROM mart_payment_failure_opportunity
    GROUP BY 1, 2
)
SELECT
    *,
    failed_transaction_count / sum(failed_transaction_count) OVER whole AS count_share,
    failed_payment_value / nullif(sum(failed_payment_value) OVER whole, 0) AS value_share
FROM classes
WINDOW whole AS (PARTITION BY currency)
