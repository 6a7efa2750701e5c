-- uses: distinct_payments
SELECT
    transaction_id, merchant_id, p.currency, p.amount_minor,
    coalesce(sum(r.amount_minor), 0)::BIGINT AS refunded_minor,
    greatest(p.amount_minor - refunded_minor, 0) AS remaining_minor,
    payment_method_type IS NOT DISTINCT FROM 'card' AS is_disputable
FROM distinct_payments AS p
LEFT JOIN (
    SELECT DISTINCT * FROM raw_refunds WHERE lower(trim(refund_status, $white_space)) != 'failed'
) AS r USING (transaction_id)
WHERE status = 'succeeded' AND transaction_date < DATE '2026-10-01'
GROUP BY 1, 2, 3, 4, payment_method_type
