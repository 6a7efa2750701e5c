-- uses: distinct_events
SELECT *, if(json_type(valid) = 'OBJECT', valid, NULL) AS payload
FROM (SELECT *, if(json_valid(payload_json), payload_json, NULL) AS valid FROM distinct_events)
