-- uses: fact_transactions, dim_date, dim_merchant, dim_customer
SELECT
    depth, f.currency,
    if(depth >= 2, strftime(calendar_date, '%Y-%m'), NULL) AS period,
    if(depth >= 3, m.processing_fee_band, NULL) AS processing_fee_band,
    if(depth >= 4, c.customer_segment, NULL) AS customer_segment,
    count(*) AS transaction_count,
    count(*) FILTER (status = 'succeeded') AS successful_transactions,
    count(DISTINCT f.customer_id) AS customers,
    sum(if(status = 'succeeded', amount, 0))::DECIMAL(28, 2) AS successful_value
FROM (SELECT *, unnest([1, 2, 3, 4]) AS depth FROM fact_transactions) AS f
LEFT JOIN dim_date ON calendar_date = f.transaction_date
LEFT JOIN dim_merchant AS m ON m.merchant_id = f.merchant_id
LEFT JOIN dim_customer AS c ON c.customer_id = f.customer_id
GROUP BY 1, 2, 3, 4, 5
