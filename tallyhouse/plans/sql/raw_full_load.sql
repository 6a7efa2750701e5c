SELECT
    table_name, row_count, len(filled) AS column_count,
    (row_count * len(filled) - list_sum(filled))::BIGINT AS null_cells
FROM (
    SELECT 'raw_customers', (SELECT count(*) FROM raw_customers), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM raw_customers)
    UNION ALL SELECT 'raw_merchants', (SELECT count(*) FROM raw_merchants), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM raw_merchants)
    UNION ALL
    SELECT 'raw_payment_methods', (SELECT count(*) FROM raw_payment_methods), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM raw_payment_methods)
    UNION ALL SELECT 'raw_transactions', (SELECT count(*) FROM raw_transactions), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM raw_transactions)
    UNION ALL SELECT 'raw_refunds', (SELECT count(*) FROM raw_refunds), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM raw_refunds)
    UNION ALL SELECT 'raw_disputes', (SELECT count(*) FROM raw_disputes), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM raw_disputes)
    UNION ALL SELECT 'raw_events', (SELECT count(*) FROM raw_events), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM raw_events)
) AS loaded(table_name, row_count, filled)
