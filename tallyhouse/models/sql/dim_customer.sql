-- uses: stg_customers
SELECT
    * EXCLUDE (data_version, record_created_at, record_last_updated, source_system),
    account_status IS NOT DISTINCT FROM 'active' AS is_active
FROM stg_customers
