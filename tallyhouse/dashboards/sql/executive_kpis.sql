-- uses: mart_payment_monetization_daily
SELECT
    currency, coalesce(month_label, 'all') AS period,
    sum(total_transactions)::BIGINT AS total_attempts,
    sum(m.successful_transactions)::BIGINT AS successful_transactions,
    sum(m.successful_transactions) / sum(total_transactions) AS success_rate,
    sum(m.successful_payment_volume)::DECIMAL(28, 2) AS successful_payment_volume,
    sum(m.refund_volume)::DECIMAL(28, 2) AS refund_volume
FROM (
    SELECT *, strftime(metric_date, '%Y-%m') AS month_label FROM mart_payment_monetization_daily
) AS m
GROUP BY GROUPING SETS ((currency, month_label), (currency))
