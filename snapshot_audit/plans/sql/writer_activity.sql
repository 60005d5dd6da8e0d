WITH history AS ({commit_history})
SELECT user_name, CAST(date_trunc('week', commit_ts) AS DATE) AS week_start,
       count(*) AS commits, count(DISTINCT (db_name, table_name)) AS tables
FROM history
GROUP BY ALL
