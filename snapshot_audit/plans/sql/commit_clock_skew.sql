WITH history AS ({commit_history}),
prev AS (
    SELECT db_name, table_name, version, commit_ts,
           lag(version) OVER w AS previous_version,
           lag(commit_ts) OVER w AS previous_ts
    FROM history
    WINDOW w AS (PARTITION BY db_name, table_name ORDER BY version)
)
SELECT db_name, table_name, version, commit_ts, previous_version, previous_ts,
       (epoch_us(previous_ts) - epoch_us(commit_ts)) // 1000 AS skew_ms
FROM prev
WHERE commit_ts < previous_ts
