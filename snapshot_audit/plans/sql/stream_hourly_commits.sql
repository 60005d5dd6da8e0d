WITH history AS ({commit_history})
SELECT db_name, table_name, date_trunc('hour', commit_ts) AS window_start, count(*) AS commits
FROM history
GROUP BY ALL
