-- uses: failures_with_recovery
SELECT
    currency, failure_code, failure_recoverability,
    count(*) AS failures, count(recovered_at) AS recovered,
    sum(amount)::DECIMAL(28, 2) AS failed_value,
    sum(if(recovered_at IS NULL, 0, amount))::DECIMAL(28, 2) AS recovered_value,
    recovered / failures AS recovery_rate,
    avg(epoch_us(recovered_at) - epoch_us(transaction_created_at)) / 60e6 AS mean_minutes
FROM failures_with_recovery
GROUP BY 1, 2, 3
