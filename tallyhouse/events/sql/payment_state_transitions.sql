-- uses: payment_steps
SELECT
    from_state, to_state, count(*) AS step_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS "share",
    avg(micros) / 1000 AS mean_ms
FROM (
    SELECT
        stage AS from_state, lead(stage, 1, 'end') OVER in_order AS to_state,
        epoch_us(lead(event_created_at) OVER in_order) - epoch_us(event_created_at) AS micros
    FROM payment_steps
    WINDOW in_order AS (PARTITION BY transaction_id ORDER BY event_created_at, stage_rank, event_id)
)
GROUP BY 1, 2
