WITH cat AS ({catalog_tables}),
fmt AS ({table_format}),
last AS ({table_last_commit})
SELECT c."database", c."table", f.delta_format,
       CASE WHEN f.delta_format THEN l.last_used_timestamp ELSE 'UNKNOWN' END AS last_used_timestamp
FROM cat c
JOIN fmt f ON c."database" = f.db_name AND c."table" = f.table_name
LEFT JOIN last l ON c."database" = l.db_name AND c."table" = l.table_name
