WITH r AS ({listing_records}),
s AS (
    SELECT *, coalesce(json_extract_string(rec, '$.backend_type') = 'AZURE_KEYVAULT'
                       AND json_type(rec, '$.backend_type') = 'VARCHAR', false) AS akv
    FROM r WHERE kind = 'secret_scopes' AND json_type(rec) = 'OBJECT'
)
SELECT workspace, captured_at,
       json_extract_string(rec, '$.name') AS name,
       CASE WHEN json_extract_string(rec, '$.backend_type') = 'DATABRICKS' THEN 'true' ELSE 'false' END
           AS databricks_scope,
       CASE WHEN akv THEN 'true' ELSE 'false' END AS azure_keyvault_scope,
       CASE WHEN akv THEN json_extract_string(rec, '$.keyvault_metadata.resource_id') END AS keyvault_resource_id,
       CASE WHEN akv THEN json_extract_string(rec, '$.keyvault_metadata.dns_name') END AS keyvault_dns_name
FROM s
WHERE coalesce(json_type(rec, '$.name') IN ('VARCHAR', 'NULL'), false)
  AND coalesce(json_type(rec, '$.backend_type') IN ('VARCHAR', 'NULL'), false)
  AND (NOT akv OR (
        coalesce(json_type(rec, '$.keyvault_metadata') = 'OBJECT', false)
    AND coalesce(json_type(rec, '$.keyvault_metadata.resource_id') IN ('VARCHAR', 'NULL'), false)
    AND coalesce(json_type(rec, '$.keyvault_metadata.dns_name') IN ('VARCHAR', 'NULL'), false)))
