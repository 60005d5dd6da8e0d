WITH r AS ({listing_records}),
cluster_ids AS (
    SELECT DISTINCT workspace, captured_at, json_extract_string(rec, '$.cluster_id') AS id
    FROM r WHERE kind = 'clusters' AND json_type(rec, '$.cluster_id') = 'VARCHAR'
),
pool_ids AS (
    SELECT DISTINCT workspace, captured_at, json_extract_string(rec, '$.instance_pool_id') AS id
    FROM r WHERE kind = 'instance_pools' AND json_type(rec, '$.instance_pool_id') = 'VARCHAR'
),
jobs AS (
    SELECT workspace, captured_at, json_extract_string(rec, '$.settings.name') AS referrer_name,
           json_extract_string(rec, '$.settings.existing_cluster_id') AS missing_id
    FROM r
    WHERE kind = 'jobs' AND json_type(rec) = 'OBJECT'
      AND json_type(rec, '$.settings.existing_cluster_id') = 'VARCHAR'
      AND coalesce(json_type(rec, '$.settings') = 'OBJECT', false)
      AND coalesce(json_type(rec, '$.settings.name') IN ('VARCHAR', 'NULL'), false)
      AND coalesce(json_type(rec, '$.settings.format') IN ('VARCHAR', 'NULL'), false)
      AND coalesce(json_type(rec, '$.job_type') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(rec, '$.settings.timeout_seconds') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
      AND coalesce(json_type(rec, '$.settings.schedule') IN ('OBJECT', 'NULL'), true)
      AND (coalesce(json_type(rec, '$.settings.schedule') <> 'OBJECT', true) OR (
            coalesce(json_type(rec, '$.settings.schedule.quartz_cron_expression') IN ('VARCHAR', 'NULL'), false)
        AND coalesce(json_type(rec, '$.settings.schedule.timezone_id') IN ('VARCHAR', 'NULL'), false)))
),
clusters AS (
    SELECT workspace, captured_at, json_extract_string(rec, '$.cluster_name') AS referrer_name,
           json_extract_string(rec, '$.instance_pool_id') AS missing_id
    FROM r
    WHERE kind = 'clusters' AND json_type(rec) = 'OBJECT'
      AND json_type(rec, '$.instance_pool_id') = 'VARCHAR'
      AND coalesce(json_type(rec, '$.cluster_name') IN ('VARCHAR', 'NULL'), false)
      AND coalesce(json_type(rec, '$.spark_version') IN ('VARCHAR', 'NULL'), false)
      AND coalesce(json_type(rec, '$.azure_attributes') = 'OBJECT', false)
      AND coalesce(json_type(rec, '$.azure_attributes.first_on_demand') IN ('BIGINT', 'UBIGINT', 'NULL'), false)
      AND coalesce(json_type(rec, '$.azure_attributes.availability') IN ('VARCHAR', 'NULL'), false)
      AND coalesce(json_type(rec, '$.autotermination_minutes') IN ('BIGINT', 'UBIGINT', 'NULL'), false)
      AND coalesce(json_type(rec, '$.node_type_id') IN ('VARCHAR', 'NULL'), false)
)
SELECT workspace, captured_at, 'job' AS referrer_kind, referrer_name, missing_id FROM jobs j
WHERE NOT EXISTS (SELECT 1 FROM cluster_ids c WHERE c.workspace = j.workspace AND c.captured_at = j.captured_at
                                               AND c.id = j.missing_id)
UNION ALL
SELECT workspace, captured_at, 'cluster', referrer_name, missing_id FROM clusters k
WHERE NOT EXISTS (SELECT 1 FROM pool_ids p WHERE p.workspace = k.workspace AND p.captured_at = k.captured_at
                                            AND p.id = k.missing_id)
