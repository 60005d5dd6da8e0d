WITH n AS ({normalize_jobs}),
sides AS ({latest_captures})
SELECT job_name, job_type, job_format, cron_schedule, timezone, timeout_seconds FROM n JOIN sides s USING (workspace, captured_at) WHERE s.side = 'source'
EXCEPT ALL
SELECT job_name, job_type, job_format, cron_schedule, timezone, timeout_seconds FROM n JOIN sides s USING (workspace, captured_at) WHERE s.side = 'target'
