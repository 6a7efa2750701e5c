-- uses: int_transactions_auth
SELECT * FROM int_transactions_auth
