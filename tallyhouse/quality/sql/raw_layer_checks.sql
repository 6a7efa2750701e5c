SELECT *, violations = 0 AS passed
FROM (
    SELECT 'raw_transactions', 'transaction_id', 'not_null', count(*) - count(transaction_id)
    FROM raw_transactions
    UNION ALL SELECT 'raw_transactions', 'transaction_id', 'unique', count(*)
    FROM (SELECT 1 FROM raw_transactions GROUP BY transaction_id HAVING count(transaction_id) > 1)
    UNION ALL SELECT 'failure_reasons', 'failure_code', 'unique', count(*)
    FROM (SELECT 1 FROM failure_reasons GROUP BY failure_code HAVING count(failure_code) > 1)
    UNION ALL SELECT 'failure_reasons', name, 'not_null', value
    FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (notes))) FROM failure_reasons)
        ON COLUMNS(*)
    )
    UNION ALL SELECT 'failure_reasons', 'failure_category', 'accepted_values', count(*)
    FROM failure_reasons WHERE failure_category NOT IN ('soft_decline', 'hard_decline')
    UNION ALL SELECT 'failure_reasons', 'failure_recoverability', 'accepted_values', count(*)
    FROM failure_reasons WHERE failure_recoverability NOT IN ('high', 'medium', 'low')
) AS checks(model, column_name, check_type, violations)
