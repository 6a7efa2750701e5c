-- uses: event_objects
SELECT
    api_version, event_type, payload_key,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(kind)
        ELSE 'number'
    END AS json_type,
    count(*) AS event_count, min(event_date) AS first_date, max(event_date) AS last_date
FROM (
    SELECT api_version, event_type, event_date, member.key AS payload_key, member.type AS kind
    FROM event_objects JOIN LATERAL json_each(payload) AS member ON true
    QUALIFY member.id = max(member.id) OVER (PARTITION BY event_id, member.key)
)
GROUP BY 1, 2, 3, 4
