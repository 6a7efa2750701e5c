-- uses: distinct_payments
WITH steps(transaction_id, stage, permille, payload) AS (
    SELECT
        transaction_id, 'created', 0,
        to_json({amount_minor: amount_minor, currency: currency, status: 'requires_confirmation'})
    FROM distinct_payments
    UNION ALL SELECT transaction_id, 'processing', 550, to_json({status: 'processing'})
    FROM distinct_payments WHERE status = 'succeeded'
    UNION ALL SELECT transaction_id, status, 1000, to_json({status: status})
    FROM distinct_payments WHERE status IN ('succeeded', 'canceled', 'requires_action')
    UNION ALL
    SELECT
        transaction_id, 'payment_failed', 1000,
        to_json({status: status, failure_code: failure_code})
    FROM distinct_payments WHERE status = 'requires_payment_method'
    UNION ALL SELECT transaction_id, 'processing', 1000, to_json({status: 'processing'})
    FROM distinct_payments
    WHERE coalesce(status, '') NOT IN (
        'succeeded', 'canceled', 'requires_action', 'requires_payment_method'
    )
),
happenings(event_type, object_type, object_id, transaction_id, micros, payload) AS (
    SELECT
        'payment_intent.' || stage, 'payment_intent', transaction_id, transaction_id,
        epoch_us(transaction_created_at) + permille * coalesce(processing_time_ms, 0), payload
    FROM steps JOIN distinct_payments USING (transaction_id)
    UNION
    SELECT
        'refund.created', 'refund', refund_id, transaction_id, refund_created_at // 1000,
        to_json({
            amount_minor: amount_minor, currency: currency,
            status: refund_status, reason: refund_reason
        })
    FROM raw_refunds
    UNION
    SELECT
        'charge.dispute.created', 'dispute', dispute_id, transaction_id, dispute_created_at // 1000,
        to_json({
            amount_minor: amount_minor, currency: currency,
            status: dispute_status, reason: dispute_reason
        })
    FROM raw_disputes
),
-- The hexadecimal constant is the DNS namespace of RFC 9562.
hashed AS (
    SELECT
        *,
        sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode(object_id || ':' || event_type))
            AS digest
    FROM happenings
)
SELECT
    concat(
        'evt_', digest[1:12], '5', digest[14:16],
        lower(hex(8 + ('0x' || digest[17])::INT % 4)), digest[18:24]
    ) AS event_id,
    event_type, object_type, object_id, transaction_id, customer_id, merchant_id,
    make_timestamp(micros) AS event_created_at,
    'synthetic-v1' AS api_version, false AS livemode, 'synthetic' AS source_system,
    payload::VARCHAR AS payload_json, make_timestamp(micros) AS record_created_at
FROM hashed JOIN distinct_payments USING (transaction_id)
