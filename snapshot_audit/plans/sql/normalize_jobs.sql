WITH r AS ({listing_records}),
j AS (SELECT *, coalesce(json_type(rec, '$.settings.schedule') = 'OBJECT', false) AS has_schedule
      FROM r WHERE kind = 'jobs' AND json_type(rec) = 'OBJECT')
SELECT workspace, captured_at,
       json_extract_string(rec, '$.settings.name') AS job_name,
       json_extract_string(rec, '$.job_type') AS job_type,
       json_extract_string(rec, '$.settings.format') AS job_format,
       json_extract_string(rec, '$.settings.schedule.quartz_cron_expression') AS cron_schedule,
       json_extract_string(rec, '$.settings.schedule.timezone_id') AS timezone,
       CAST(json_extract(rec, '$.settings.timeout_seconds') AS BIGINT) AS timeout_seconds
FROM j
WHERE coalesce(json_type(rec, '$.settings') = 'OBJECT', false)
  AND coalesce(json_type(rec, '$.settings.name') IN ('VARCHAR', 'NULL'), false)
  AND coalesce(json_type(rec, '$.settings.format') IN ('VARCHAR', 'NULL'), false)
  AND coalesce(json_type(rec, '$.job_type') IN ('VARCHAR', 'NULL'), true)
  AND coalesce(json_type(rec, '$.settings.timeout_seconds') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
  AND coalesce(json_type(rec, '$.settings.schedule') IN ('OBJECT', 'NULL'), true)
  AND (NOT has_schedule OR (
        coalesce(json_type(rec, '$.settings.schedule.quartz_cron_expression') IN ('VARCHAR', 'NULL'), false)
    AND coalesce(json_type(rec, '$.settings.schedule.timezone_id') IN ('VARCHAR', 'NULL'), false)))
