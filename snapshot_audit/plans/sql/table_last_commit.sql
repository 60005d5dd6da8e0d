WITH history AS ({commit_history})
SELECT
    db_name, table_name,
    max(commit_ts) AS last_commit_ts,
    strftime(max(commit_ts), '%Y-%m-%d %H:%M:%S')
        || CASE WHEN epoch_us(max(commit_ts)) % 1000000 = 0 THEN ''
                ELSE '.' || rtrim(lpad(CAST(epoch_us(max(commit_ts)) % 1000000 AS VARCHAR), 6, '0'), '0') END
        AS last_used_timestamp,
    count(*) AS commits
FROM history
GROUP BY db_name, table_name
