WITH history AS ({commit_history})
SELECT db_name, table_name, CAST(commit_ts AS DATE) AS day, operation,
       count(*) AS commits, min(version) AS first_version, max(version) AS last_version
FROM history
GROUP BY ALL
