WITH r AS ({listing_records})
SELECT workspace, captured_at,
       json_extract_string(rec, '$.cluster_name') AS cluster_name,
       json_extract_string(rec, '$.spark_version') AS dbr_version,
       CAST(json_extract(rec, '$.azure_attributes.first_on_demand') AS BIGINT) AS first_on_demand,
       json_extract_string(rec, '$.azure_attributes.availability') AS availability,
       CAST(json_extract(rec, '$.autotermination_minutes') AS BIGINT) AS autotermination_minutes,
       json_extract_string(rec, '$.node_type_id') AS instance_type
FROM r
WHERE kind = 'clusters' AND json_type(rec) = 'OBJECT'
  AND coalesce(json_type(rec, '$.cluster_name') IN ('VARCHAR', 'NULL'), false)
  AND coalesce(json_type(rec, '$.spark_version') IN ('VARCHAR', 'NULL'), false)
  AND coalesce(json_type(rec, '$.azure_attributes') = 'OBJECT', false)
  AND coalesce(json_type(rec, '$.azure_attributes.first_on_demand') IN ('BIGINT', 'UBIGINT', 'NULL'), false)
  AND coalesce(json_type(rec, '$.azure_attributes.availability') IN ('VARCHAR', 'NULL'), false)
  AND coalesce(json_type(rec, '$.autotermination_minutes') IN ('BIGINT', 'UBIGINT', 'NULL'), false)
  AND coalesce(json_type(rec, '$.node_type_id') IN ('VARCHAR', 'NULL'), false)
