WITH c AS ({normalize_clusters}),
r AS ({listing_records}),
good AS (
    SELECT r.workspace, r.captured_at, json_extract_string(rec, '$.spark_version') AS dbr_version,
           CASE WHEN json_type(rec, '$.cluster_source') = 'VARCHAR' THEN json_extract_string(rec, '$.cluster_source') END
               AS cluster_source,
           CAST(json_extract(rec, '$.autotermination_minutes') AS BIGINT) AS auto
    FROM r
    WHERE kind = 'clusters' AND json_type(rec) = 'OBJECT'
      AND coalesce(json_type(rec, '$.cluster_name') IN ('VARCHAR', 'NULL'), false)
      AND coalesce(json_type(rec, '$.spark_version') IN ('VARCHAR', 'NULL'), false)
      AND coalesce(json_type(rec, '$.azure_attributes') = 'OBJECT', false)
      AND coalesce(json_type(rec, '$.azure_attributes.first_on_demand') IN ('BIGINT', 'UBIGINT', 'NULL'), false)
      AND coalesce(json_type(rec, '$.azure_attributes.availability') IN ('VARCHAR', 'NULL'), false)
      AND coalesce(json_type(rec, '$.autotermination_minutes') IN ('BIGINT', 'UBIGINT', 'NULL'), false)
      AND coalesce(json_type(rec, '$.node_type_id') IN ('VARCHAR', 'NULL'), false)
)
SELECT workspace, captured_at, dbr_version, cluster_source, count(*) AS clusters,
       count(*) FILTER (WHERE auto > 0) AS auto_terminating
FROM good
GROUP BY ALL
