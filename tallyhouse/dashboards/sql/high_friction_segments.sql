-- uses: mart_customer_payment_health, dim_customer
WITH segments AS (
    SELECT
        customer_segment, customer_value_segment, count(DISTINCT customer_id) AS customers,
        count(DISTINCT customer_id) FILTER (is_repeat_failure_customer) AS repeat_failure_customers,
        count(DISTINCT customer_id) FILTER (no_recent_success_flag) AS no_recent_success_customers,
        repeat_failure_customers / customers AS repeat_failure_share
    FROM mart_customer_payment_health LEFT JOIN dim_customer USING (customer_id)
    GROUP BY 1, 2
)
SELECT
    *,
    (
        SELECT 1 + count(*) FROM segments AS other
        WHERE other.repeat_failure_share > segments.repeat_failure_share
    )::INT AS "position"
FROM segments
