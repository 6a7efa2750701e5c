-- uses: mart_merchant_health
SELECT
    floor(merchant_authorization_rate_pct)::INT // 10 * 10 AS rate_band,
    count(*) AS merchant_days, count(DISTINCT merchant_id) AS merchants,
    sum(eligible_payment_attempts)::BIGINT AS eligible_payment_attempts
FROM mart_merchant_health
GROUP BY 1
