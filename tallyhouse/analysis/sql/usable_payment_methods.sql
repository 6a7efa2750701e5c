-- uses: stg_customers
SELECT
    customer_id, list(payment_method_id ORDER BY payment_method_id) AS payment_method_ids,
    count(*) AS method_count
FROM raw_payment_methods JOIN stg_customers USING (customer_id)
WHERE account_status = 'active'
GROUP BY 1
