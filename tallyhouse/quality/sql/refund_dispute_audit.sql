-- uses: distinct_payments
WITH records AS (
    SELECT
        'refund' AS record_type, refund_id AS record_id, transaction_id, currency,
        refund_created_at // 1000 AS micros,
        sum(amount_minor) OVER (
            PARTITION BY transaction_id ORDER BY refund_created_at // 1000, refund_id
        ) AS refunded
    FROM (SELECT DISTINCT * FROM raw_refunds)
    UNION
    SELECT 'dispute', dispute_id, transaction_id, currency, dispute_created_at // 1000, NULL
    FROM raw_disputes
),
findings AS (
    SELECT
        record_type, record_id,
        unnest(if(p.transaction_id IS NULL, ['unknown_payment'], [
            if(p.status = 'succeeded', NULL, 'payment_not_succeeded'),
            if(micros < epoch_us(p.transaction_created_at), 'before_payment', NULL),
            if(upper(trim(r.currency, $white_space)) != p.currency, 'currency_differs', NULL),
            if(record_type = 'refund' OR p.payment_method_type = 'card', NULL, 'not_card'),
            if(refunded > p.amount_minor, 'over_refunded', NULL)
        ])) AS finding,
        r.transaction_id
    FROM records AS r LEFT JOIN distinct_payments AS p ON p.transaction_id = r.transaction_id
)
SELECT * FROM findings WHERE finding IS NOT NULL
