-- uses: mart_payment_monetization_daily
WITH rated AS (
    SELECT
        m.metric_date, m.currency, m.successful_payment_volume, m.refund_volume,
        if(m.currency = 'EUR', m.metric_date, fx.rate_date) AS rate_date,
        if(m.currency = 'EUR', 1, fx.eur_per_unit)::DECIMAL(18, 8) AS eur_per_unit
    FROM mart_payment_monetization_daily AS m
    LEFT JOIN fx_rates AS fx
        ON fx.currency = m.currency
        AND fx.eur_per_unit IS NOT NULL
        AND m.metric_date - fx.rate_date BETWEEN 0 AND 7
    QUALIFY 1 = row_number() OVER (
        PARTITION BY m.metric_date, m.currency ORDER BY fx.rate_date DESC, fx.published_at DESC
    )
),
converted AS (
    SELECT
        * EXCLUDE (refund_volume),
        round(successful_payment_volume * eur_per_unit, 2)::DECIMAL(28, 2) AS successful_eur,
        round(refund_volume * eur_per_unit, 2)::DECIMAL(28, 2) AS refund_eur
    FROM rated
)
SELECT
    *, (sum(successful_eur) OVER (PARTITION BY metric_date))::DECIMAL(28, 2) AS day_successful_eur
FROM converted
