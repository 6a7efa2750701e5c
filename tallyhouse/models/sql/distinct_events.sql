SELECT DISTINCT
    event_id, event_type, object_type, object_id, transaction_id, customer_id, merchant_id,
    make_timestamp(r.event_created_at // 1000) AS event_created_at,
    make_timestamp(r.event_created_at // 1000)::DATE AS event_date,
    api_version, livemode, source_system, payload_json,
    make_timestamp(r.record_created_at // 1000) AS record_created_at
FROM raw_events AS r
