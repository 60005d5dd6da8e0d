WITH cat AS ({catalog_tables}),
last AS ({table_last_commit})
SELECT l.db_name, l.table_name, l.commits, l.last_commit_ts
FROM last l
WHERE NOT EXISTS (SELECT 1 FROM cat c WHERE c."database" = l.db_name AND c."table" = l.table_name)
