-- uses: mart_card_auth_rates_daily
WITH days AS (
    SELECT
        transaction_date, merchant_country, card_brand,
        sum(eligible_transactions)::BIGINT AS eligible,
        sum(successful_transactions)::BIGINT AS successful
    FROM mart_card_auth_rates_daily
    GROUP BY 1, 2, 3
),
compared AS (
    SELECT
        days.*,
        coalesce(sum(past.eligible), 0)::BIGINT AS baseline_eligible,
        sum(past.successful) / sum(past.eligible) AS baseline_rate
    FROM days
    LEFT JOIN days AS past
        ON past.merchant_country IS NOT DISTINCT FROM days.merchant_country
        AND past.card_brand IS NOT DISTINCT FROM days.card_brand
        AND days.transaction_date - past.transaction_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN baseline_eligible >= 20 AND baseline_rate NOT IN (0, 1) THEN round(
        (successful - eligible * baseline_rate)
            / sqrt(eligible * baseline_rate * (1 - baseline_rate)),
        4
    ) END AS z_score,
    coalesce(z_score < -3, false) AS is_anomaly
FROM compared
