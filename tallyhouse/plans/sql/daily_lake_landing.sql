-- uses: daily_rows
SELECT
    table_name[5:] AS dataset, own_day AS batch_date,
    'raw/' || table_name[5:] || strftime(own_day, '/%Y/%m/%d') AS folder, count(*) AS row_count
FROM daily_rows
GROUP BY table_name, own_day
