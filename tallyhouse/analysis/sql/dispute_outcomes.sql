-- uses: stg_disputes, distinct_payments, stg_merchants
WITH distinct_cases AS (
    SELECT DISTINCT
        dispute_id, evidence_due_at, merchant_tier,
        lower(trim(dispute_reason, $white_space)) AS reason,
        lower(trim(dispute_status, $white_space)) AS state,
        epoch_us(closed_at) - epoch_us(dispute_created_at) AS micros_open
    FROM stg_disputes
    LEFT JOIN distinct_payments USING (transaction_id)
    LEFT JOIN stg_merchants USING (merchant_id)
)
SELECT
    reason AS dispute_reason, merchant_tier, count(*) AS cases,
    count(*) FILTER (state = 'won') AS won, count(*) FILTER (state = 'lost') AS lost,
    count(*) FILTER (state IN ('needs_response', 'under_review')) AS open_cases,
    count(*) FILTER (state = 'needs_response' AND evidence_due_at < TIMESTAMP '2026-10-01')
        AS overdue,
    won / nullif(won + lost, 0) AS win_rate,
    median(micros_open) FILTER (state IN ('won', 'lost')) / 86400e6 AS median_days_to_close
FROM distinct_cases
GROUP BY 1, 2
