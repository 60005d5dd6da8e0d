-- Create configurations of the pools of the latest source capture, as JSON with every key.
WITH r AS ({listing_records}),
sides AS ({latest_captures})
SELECT json_extract_string(rec, '$.instance_pool_name') AS instance_pool_name,
       json_object(
           'instance_pool_name', json_extract_string(rec, '$.instance_pool_name'),
           'node_type_id', json_extract_string(rec, '$.node_type_id'),
           'min_idle_instances', CAST(json_extract(rec, '$.min_idle_instances') AS BIGINT),
           'idle_instance_autotermination_minutes',
               CAST(json_extract(rec, '$.idle_instance_autotermination_minutes') AS BIGINT),
           'azure_attributes', json_object('availability', json_extract_string(rec, '$.azure_attributes.availability')),
           'enable_elastic_disk', CAST(json_extract(rec, '$.enable_elastic_disk') AS BOOLEAN)
       ) AS config_json
FROM r JOIN sides s USING (workspace, captured_at)
WHERE s.side = 'source' AND kind = 'instance_pools' AND json_type(rec) = 'OBJECT'
  AND coalesce(json_type(rec, '$.instance_pool_name') IN ('VARCHAR', 'NULL'), false)
  AND coalesce(json_type(rec, '$.min_idle_instances') IN ('BIGINT', 'UBIGINT', 'NULL'), false)
  AND coalesce(json_type(rec, '$.node_type_id') IN ('VARCHAR', 'NULL'), false)
  AND coalesce(json_type(rec, '$.idle_instance_autotermination_minutes') IN ('BIGINT', 'UBIGINT', 'NULL'), false)
  AND coalesce(json_type(rec, '$.azure_attributes') = 'OBJECT', false)
  AND coalesce(json_type(rec, '$.azure_attributes.availability') IN ('VARCHAR', 'NULL'), false)
  AND coalesce(json_type(rec, '$.enable_elastic_disk') IN ('BOOLEAN', 'NULL'), false)
