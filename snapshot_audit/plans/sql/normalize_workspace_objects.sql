WITH r AS ({listing_records})
SELECT workspace, captured_at, listed_path,
       regexp_extract(json_extract_string(rec, '$.path'), '([^/]*)$', 1) AS file_name,
       json_extract_string(rec, '$.path') AS file_path,
       json_extract_string(rec, '$.object_type') AS file_type
FROM r
WHERE kind = 'objects' AND json_type(rec) = 'OBJECT'
  AND coalesce(json_type(rec, '$.path') = 'VARCHAR', false)
  AND coalesce(json_type(rec, '$.object_type') IN ('VARCHAR', 'NULL'), false)
