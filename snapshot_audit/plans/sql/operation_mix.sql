WITH history AS ({commit_history})
SELECT db_name, operation, count(*) AS commits, count(DISTINCT table_name) AS tables
FROM history
GROUP BY ALL
