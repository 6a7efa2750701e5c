-- uses: mart_customer_payment_health
SELECT
    rolling_30d_failure_count, count(*) AS customer_days, count(DISTINCT customer_id) AS customers,
    count(*) / (SELECT count(*) FROM mart_customer_payment_health) AS "share"
FROM mart_customer_payment_health
GROUP BY 1
