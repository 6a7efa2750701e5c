-- uses: stg_transactions
WITH labeled AS (
    SELECT
        transaction_date,
        ['succeeded', 'requires_payment_method', 'requires_action', 'canceled', 'processing']
            AS known,
        if(list_contains(known, status), status, 'other') AS own
    FROM stg_transactions
)
SELECT
    transaction_date AS metric_date, status,
    count(*) FILTER (own = status) AS transaction_count,
    transaction_count / count(*) AS "share"
FROM (SELECT *, unnest(known || ['other']) AS status FROM labeled)
GROUP BY 1, 2
