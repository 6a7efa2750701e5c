SELECT unnest(['raw_transactions', 'raw_refunds', 'raw_disputes', 'raw_events']) AS table_name
