-- uses: stg_transactions, stg_refunds, stg_disputes, stg_merchants
SELECT *, violations = 0 AS passed
FROM (
    SELECT 'stg_transactions', name, 'not_null', value
    FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS([
            'transaction_id', 'merchant_id', 'transaction_created_at', 'transaction_date', 'amount',
            'currency', 'status'
        ])) FROM stg_transactions
    ) ON COLUMNS(*))
    UNION ALL SELECT 'stg_refunds', name, 'not_null', value
    FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS([
            'refund_id', 'transaction_id', 'refund_created_at', 'refund_amount', 'currency',
            'refund_status'
        ])) FROM stg_refunds
    ) ON COLUMNS(*))
    UNION ALL SELECT 'stg_disputes', name, 'not_null', value
    FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS([
            'dispute_id', 'transaction_id', 'dispute_created_at', 'currency', 'dispute_status'
        ])) FROM stg_disputes
    ) ON COLUMNS(*))
    UNION ALL SELECT 'stg_merchants', name, 'not_null', value
    FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(['merchant_id', 'account_status'])) FROM stg_merchants
    ) ON COLUMNS(*))
    UNION ALL SELECT 'stg_transactions', 'transaction_id', 'unique', count(*)
    FROM (SELECT 1 FROM stg_transactions GROUP BY transaction_id HAVING count(transaction_id) > 1)
    UNION ALL SELECT 'stg_refunds', 'refund_id', 'unique', count(*)
    FROM (SELECT 1 FROM stg_refunds GROUP BY refund_id HAVING count(refund_id) > 1)
    UNION ALL SELECT 'stg_disputes', 'dispute_id', 'unique', count(*)
    FROM (SELECT 1 FROM stg_disputes GROUP BY dispute_id HAVING count(dispute_id) > 1)
    UNION ALL SELECT 'stg_merchants', 'merchant_id', 'unique', count(*)
    FROM (SELECT 1 FROM stg_merchants GROUP BY merchant_id HAVING count(merchant_id) > 1)
    UNION ALL SELECT 'stg_transactions', 'status', 'accepted_values', count(*)
    FROM stg_transactions
    WHERE status NOT IN (
        'succeeded', 'requires_payment_method', 'canceled', 'requires_action', 'processing'
    )
    UNION ALL SELECT 'stg_disputes', 'dispute_status', 'accepted_values', count(*)
    FROM stg_disputes WHERE dispute_status NOT IN ('needs_response', 'under_review', 'won', 'lost')
    UNION ALL SELECT 'stg_transactions', 'amount_minor', 'between', count(*)
    FROM stg_transactions WHERE amount_minor < 0
    UNION ALL SELECT 'stg_transactions', 'processing_time_ms', 'between', count(*)
    FROM stg_transactions WHERE processing_time_ms < 0
    UNION ALL SELECT 'stg_transactions', 'risk_score', 'between', count(*)
    FROM stg_transactions WHERE risk_score < 0 OR risk_score > 1 OR isnan(risk_score)
    UNION ALL SELECT 'stg_refunds', 'refund_amount', 'between', count(*)
    FROM stg_refunds WHERE refund_amount < 0
    UNION ALL SELECT 'stg_transactions', 'currency', 'length', count(*)
    FROM stg_transactions WHERE length(currency) != 3
    UNION ALL SELECT 'stg_refunds', 'transaction_id', 'relationships', count(transaction_id)
    FROM stg_refunds ANTI JOIN stg_transactions USING (transaction_id)
    UNION ALL SELECT 'stg_disputes', 'transaction_id', 'relationships', count(transaction_id)
    FROM stg_disputes ANTI JOIN stg_transactions USING (transaction_id)
) AS checks(model, column_name, check_type, violations)
