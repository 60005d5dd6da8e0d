WITH r AS ({listing_records})
SELECT workspace, captured_at,
       json_extract_string(rec, '$.displayName') AS displayName,
       json_extract_string(rec, '$.userName') AS userName,
       CAST(json_extract(rec, '$.active') AS BOOLEAN) AS active
FROM r
WHERE kind = 'users' AND json_type(rec) = 'OBJECT'
  AND coalesce(json_type(rec, '$.userName') IN ('VARCHAR', 'NULL'), false)
  AND coalesce(json_type(rec, '$.active') IN ('BOOLEAN', 'NULL'), false)
  AND coalesce(json_type(rec, '$.displayName') IN ('VARCHAR', 'NULL'), true)
