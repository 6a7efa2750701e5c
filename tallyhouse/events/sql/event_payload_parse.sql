-- uses: event_objects
SELECT
    event_id, event_type, object_id, event_created_at,
    CASE WHEN payload_json IS NULL THEN 'missing' WHEN payload IS NULL THEN 'invalid' ELSE 'ok' END
        AS payload_state,
    try_cast(regexp_extract(payload ->> '$.amount_minor', '^-?[0-9]+$') AS BIGINT) AS amount_minor,
    texts[1] AS currency, texts[2] AS status, texts[3] AS failure_code, texts[4] AS reason,
    texts[5] AS channel
FROM (
    SELECT
        *,
        [
            if(json_type(payload, path) = 'VARCHAR', json_extract_string(payload, path), NULL)
            FOR path IN [
                '$.currency', '$.status', '$.failure_code', '$.reason', '$.context.channel'
            ]
        ] AS texts
    FROM event_objects
)
