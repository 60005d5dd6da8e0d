SELECT DISTINCT db_name AS "database", table_name AS "table", db_name || '.' || table_name AS full_name
FROM metastore_tables
WHERE NOT is_temporary
