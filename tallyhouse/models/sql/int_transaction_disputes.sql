-- uses: stg_disputes
SELECT
    transaction_id, 1 AS has_dispute, len(times) AS dispute_count,
    times[1] AS first_dispute_at, times[-1] AS latest_dispute_at,
    lost AS lost_dispute_count, sign(lost)::INT AS has_lost_dispute
FROM (
    SELECT
        transaction_id,
        list_sort(list(dispute_created_at)) AS times,
        count(*) FILTER (dispute_status = 'lost') AS lost
    FROM stg_disputes
    GROUP BY ALL
)
