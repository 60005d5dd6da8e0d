WITH cat AS ({catalog_tables}),
fmt AS ({table_format}),
last AS ({table_last_commit})
SELECT c."database", c."table", l.last_commit_ts,
       CAST(floor((epoch_us(TIMESTAMP '2026-08-01 00:00:00') - epoch_us(l.last_commit_ts)) / 86400000000.0) AS BIGINT)
           AS idle_days
FROM cat c
JOIN fmt f ON c."database" = f.db_name AND c."table" = f.table_name AND f.delta_format
LEFT JOIN last l ON c."database" = l.db_name AND c."table" = l.table_name
WHERE l.last_commit_ts IS NULL OR l.last_commit_ts < TIMESTAMP '2026-08-01 00:00:00'
