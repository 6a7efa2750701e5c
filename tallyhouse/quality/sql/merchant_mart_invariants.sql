-- uses: mart_merchant_health
SELECT
    check_name, (SELECT count(*) FROM mart_merchant_health) AS rows_checked,
    violations, violations = 0 AS passed
FROM (
    SELECT 'unique_grain', count(*)
    FROM (
        SELECT 1 FROM mart_merchant_health
        GROUP BY metric_date, merchant_id, currency HAVING count(*) > 1
    )
    UNION ALL SELECT 'rate_bounds', count(*)
    FROM mart_merchant_health
    WHERE least(*COLUMNS('_rate_pct$')) < 0 OR greatest(*COLUMNS('_rate_pct$')) > 100
    UNION ALL SELECT 'reconciliation', count(*)
    FROM mart_merchant_health
    WHERE 0 > least(
        -abs(eligible_payment_attempts - successful_transactions - failed_transactions),
        successful_transactions - greatest(refunded_transactions, disputed_transactions),
        disputed_transactions - lost_dispute_transactions,
        *COLUMNS('_payment_value$')
    )
) AS checks(check_name, violations)
