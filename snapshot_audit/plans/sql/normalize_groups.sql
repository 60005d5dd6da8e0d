WITH r AS ({listing_records})
SELECT workspace, captured_at, json_extract_string(rec, '$.displayName') AS displayName
FROM r
WHERE kind = 'groups' AND json_type(rec) = 'OBJECT'
  AND coalesce(json_type(rec, '$.displayName') IN ('VARCHAR', 'NULL'), false)
