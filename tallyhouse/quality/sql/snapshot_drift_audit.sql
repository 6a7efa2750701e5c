-- uses: distinct_payments, stg_merchants
WITH pairs AS (
    SELECT
        transaction_date,
        unnest([
            ['mcc', m.merchant_id, p.mcc, m.mcc],
            ['merchant_country', m.merchant_id, p.merchant_country, m.merchant_country],
            [
                'payment_method_type', k.payment_method_id, p.payment_method_type,
                lower(trim(k.payment_method_type, $white_space))
            ],
            [
                'card_brand', k.payment_method_id, p.card_brand,
                lower(trim(k.card_brand, $white_space))
            ],
            [
                'card_funding', k.payment_method_id, p.card_funding,
                lower(trim(k.card_funding, $white_space))
            ],
            [
                'issuer_country', k.payment_method_id, coalesce(p.issuer_country, 'UNKNOWN'),
                coalesce(upper(trim(k.issuer_country, $white_space)), 'UNKNOWN')
            ],
            [
                'is_cross_border', p.merchant_country, p.is_cross_border::VARCHAR,
                (coalesce(p.issuer_country, 'UNKNOWN') != p.merchant_country)::VARCHAR
            ]
        ]) AS pair -- The attribute, what must exist for a comparison, and the two values.
    FROM distinct_payments AS p
    LEFT JOIN stg_merchants AS m ON m.merchant_id = p.merchant_id
    LEFT JOIN raw_payment_methods AS k ON k.payment_method_id = p.payment_method_id
)
SELECT
    transaction_date, pair[1] AS attribute, count(pair[2]) AS compared,
    count(pair[2]) FILTER (pair[3] IS DISTINCT FROM pair[4]) AS differing
FROM pairs
GROUP BY 1, 2
