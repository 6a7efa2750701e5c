-- uses: distinct_payments, stg_refunds, stg_merchants
WITH paid AS (
    SELECT
        *,
        (
            SELECT sum(refund_amount) FROM (SELECT DISTINCT * FROM stg_refunds) AS r
            WHERE r.transaction_id = p.transaction_id
                AND lower(trim(refund_status, $white_space)) = 'succeeded'
        ) AS refunded,
        transaction_id IN (
            SELECT transaction_id FROM raw_disputes
            WHERE lower(trim(dispute_status, $white_space)) = 'lost'
        ) AS is_lost
    FROM distinct_payments AS p
    WHERE status = 'succeeded'
)
SELECT
    merchant_id, strftime(transaction_date, '%Y-%m') AS period, currency, count(*) AS payments,
    sum(amount)::DECIMAL(28, 2) AS gross_value,
    round(gross_value * coalesce(any_value(processing_fee_pct), 0), 2)::DECIMAL(28, 2) AS fee_value,
    coalesce(sum(refunded), 0)::DECIMAL(28, 2) AS refund_value,
    sum(if(is_lost, amount, 0))::DECIMAL(28, 2) AS lost_dispute_value,
    (gross_value - fee_value - refund_value - lost_dispute_value)::DECIMAL(28, 2) AS net_value
FROM paid LEFT JOIN stg_merchants USING (merchant_id)
GROUP BY 1, 2, 3
