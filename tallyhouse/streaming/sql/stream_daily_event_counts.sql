-- uses: distinct_events
SELECT
    event_date, event_type,
    count(*) FILTER (is_late IS NOT true) AS on_time_events,
    count(*) FILTER (is_late) AS late_events
FROM (
    SELECT *, record_created_at > event_created_at + INTERVAL 48 HOUR AS is_late
    FROM distinct_events
)
GROUP BY 1, 2
