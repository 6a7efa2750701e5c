-- uses: int_transaction_refunds, int_transaction_disputes, int_transactions_failure
-- uses: int_transactions_customer_daily
SELECT *, violations = 0 AS passed
FROM (
    SELECT 'int_transaction_refunds', 'transaction_id', 'not_null', count(*) - count(transaction_id)
    FROM int_transaction_refunds
    UNION ALL SELECT 'int_transaction_disputes', name, 'not_null', value
    FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(['transaction_id', 'dispute_count']))
        FROM int_transaction_disputes
    ) ON COLUMNS(*))
    UNION ALL SELECT 'int_transactions_failure', name, 'not_null', value
    FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS('^(transaction_id|amount|currency|failure_.*)$'))
        FROM int_transactions_failure
    ) ON COLUMNS(*))
    UNION ALL SELECT 'int_transactions_customer_daily', name, 'not_null', value
    FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM int_transactions_customer_daily)
        ON COLUMNS(*)
    )
    UNION ALL SELECT 'int_transaction_refunds', 'transaction_id', 'unique', count(*)
    FROM (SELECT 1 FROM int_transaction_refunds GROUP BY transaction_id HAVING count(*) > 1)
    UNION ALL SELECT 'int_transaction_disputes', 'transaction_id', 'unique', count(*)
    FROM (SELECT 1 FROM int_transaction_disputes GROUP BY transaction_id HAVING count(*) > 1)
    UNION ALL SELECT 'int_transactions_failure', 'transaction_id', 'unique', count(*)
    FROM (SELECT 1 FROM int_transactions_failure GROUP BY transaction_id HAVING count(*) > 1)
    UNION ALL SELECT 'int_transaction_disputes', 'transaction_id', 'relationships', count(transaction_id)
    FROM int_transaction_disputes ANTI JOIN raw_transactions USING (transaction_id)
) AS checks(model, column_name, check_type, violations)
