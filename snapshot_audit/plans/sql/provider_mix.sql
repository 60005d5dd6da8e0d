WITH cat AS ({catalog_tables}),
fmt AS ({table_format})
SELECT c."database", coalesce(f.provider, 'none') AS provider, count(*) AS tables
FROM cat c LEFT JOIN fmt f ON c."database" = f.db_name AND c."table" = f.table_name
GROUP BY ALL
