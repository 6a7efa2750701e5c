-- uses: daily_rows, daily_tables
SELECT
    table_name[5:] AS dataset, own_day AS batch_date, count(id) > 0 AS is_present,
    count(id) AS row_count, count(DISTINCT id) AS distinct_ids,
    min(count(id)) OVER (PARTITION BY own_day) > 0 AS day_complete
FROM (SELECT *, DATE '2026-09-01' + unnest(range(30))::INT AS own_day FROM daily_tables)
LEFT JOIN daily_rows USING (table_name, own_day)
GROUP BY table_name, own_day
