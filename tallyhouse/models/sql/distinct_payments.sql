-- uses: stg_transactions
SELECT DISTINCT * FROM stg_transactions
