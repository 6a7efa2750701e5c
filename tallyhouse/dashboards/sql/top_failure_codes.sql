-- uses: mart_payment_failure_opportunity
WITH codes AS (
    SELECT
        currency, failure_code,
        sum(failed_transaction_count)::BIGINT AS failed_transaction_count,
        sum(COLUMNS('_payment_value$'))::DECIMAL(28, 2)
    FROM mart_payment_failure_opportunity
    GROUP BY 1, 2
)
SELECT
    currency, (row_number() OVER ranked)::INT AS "position", * EXCLUDE (currency),
    failed_payment_value / nullif(sum(failed_payment_value) OVER whole, 0) AS value_share,
    sum(failed_payment_value) OVER ranked / nullif(sum(failed_payment_value) OVER whole, 0)
        AS cumulative_share
FROM codes
WINDOW
    whole AS (PARTITION BY currency),
    ranked AS (PARTITION BY currency ORDER BY failed_payment_value DESC, failure_code NULLS FIRST)
QUALIFY "position" <= 5
