-- uses: staging_layer_build, intermediate_layer_build, mart_layer_build, merchant_mart_invariants
WITH results(step, layer, found) AS (
    SELECT 1, 'staging', violations FROM staging_layer_build
    UNION ALL SELECT 2, 'intermediate', violations FROM intermediate_layer_build
    UNION ALL SELECT 3, 'mart', violations FROM mart_layer_build
    UNION ALL SELECT 3, 'mart', violations FROM merchant_mart_invariants
),
reached AS (
    SELECT layer, if(step > min(step) FILTER (found > 0) OVER (), NULL, found) AS found FROM results
)
SELECT
    layer,
    CASE sign(sum(found)) WHEN 0 THEN 'passed' WHEN 1 THEN 'failed' ELSE 'skipped' END
        AS layer_status,
    count(found) AS checks_run,
    count(*) FILTER (found > 0) AS checks_failed,
    coalesce(sum(found), 0)::BIGINT AS violations
FROM reached
GROUP BY layer
