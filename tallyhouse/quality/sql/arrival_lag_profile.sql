-- uses: daily_rows
WITH lags AS (
    SELECT table_name, recorded_day - own_day AS days_late, count(DISTINCT id) AS row_count
    FROM daily_rows
    GROUP BY 1, 2
)
SELECT
    *,
    (
        SELECT sum(if(other.days_late <= lags.days_late, other.row_count, NULL)) / sum(row_count)
        FROM lags AS other
        WHERE other.table_name = lags.table_name AND other.days_late IS NOT NULL
    ) AS arrived_share
FROM lags
