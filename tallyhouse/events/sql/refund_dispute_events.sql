-- uses: derived_events
SELECT * FROM derived_events WHERE object_type IN ('refund', 'dispute')
