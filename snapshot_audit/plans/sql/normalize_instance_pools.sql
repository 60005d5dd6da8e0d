WITH r AS ({listing_records})
SELECT workspace, captured_at,
       json_extract_string(rec, '$.instance_pool_name') AS name,
       CAST(json_extract(rec, '$.min_idle_instances') AS BIGINT) AS min_idle_instances,
       json_extract_string(rec, '$.node_type_id') AS node_type_id,
       CAST(json_extract(rec, '$.idle_instance_autotermination_minutes') AS BIGINT) AS autotermination_minutes,
       json_extract_string(rec, '$.azure_attributes.availability') AS instance_availability,
       CAST(json_extract(rec, '$.enable_elastic_disk') AS BOOLEAN) AS elastic_disk_enabled
FROM r
WHERE kind = 'instance_pools' AND json_type(rec) = 'OBJECT'
  AND coalesce(json_type(rec, '$.instance_pool_name') IN ('VARCHAR', 'NULL'), false)
  AND coalesce(json_type(rec, '$.min_idle_instances') IN ('BIGINT', 'UBIGINT', 'NULL'), false)
  AND coalesce(json_type(rec, '$.node_type_id') IN ('VARCHAR', 'NULL'), false)
  AND coalesce(json_type(rec, '$.idle_instance_autotermination_minutes') IN ('BIGINT', 'UBIGINT', 'NULL'), false)
  AND coalesce(json_type(rec, '$.azure_attributes') = 'OBJECT', false)
  AND coalesce(json_type(rec, '$.azure_attributes.availability') IN ('VARCHAR', 'NULL'), false)
  AND coalesce(json_type(rec, '$.enable_elastic_disk') IN ('BOOLEAN', 'NULL'), false)
