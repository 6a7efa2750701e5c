-- uses: distinct_payments, stg_refunds, stg_disputes
WITH aged AS (
    SELECT
        transaction_id, transaction_created_at, unnest(range(1, 13))::INT AS age_weeks,
        date_trunc('week', transaction_date)::DATE AS cohort_week,
        (
            SELECT min(refund_created_at) FROM stg_refunds AS r
            WHERE r.transaction_id = p.transaction_id
        ) AS refunded_at,
        (
            SELECT min(dispute_created_at) FROM stg_disputes AS d
            WHERE d.transaction_id = p.transaction_id
        ) AS disputed_at
    FROM distinct_payments AS p
    WHERE status = 'succeeded'
)
SELECT
    cohort_week, age_weeks, count(*) AS payments,
    count(*) FILTER (refunded_at < transaction_created_at + to_weeks(age_weeks)) AS refunded,
    count(*) FILTER (disputed_at < transaction_created_at + to_weeks(age_weeks)) AS disputed,
    refunded / payments AS refund_rate, disputed / payments AS dispute_rate,
    cohort_week + to_weeks(age_weeks + 1) <= DATE '2026-10-01' AS is_mature
FROM aged
GROUP BY 1, 2
