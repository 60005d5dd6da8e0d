WITH cat AS ({catalog_tables}),
fmt AS ({table_format}),
described AS (SELECT DISTINCT db_name, table_name FROM table_descriptions),
ttype AS (
    SELECT db_name, table_name, arg_min(data_type, pos) AS table_type
    FROM table_descriptions WHERE col_name = 'Type' GROUP BY ALL
)
SELECT c."database", c."table",
       CASE WHEN d.db_name IS NULL THEN 'not_described' ELSE 'no_provider' END AS reason,
       t.table_type
FROM cat c
LEFT JOIN fmt f ON c."database" = f.db_name AND c."table" = f.table_name
LEFT JOIN described d ON c."database" = d.db_name AND c."table" = d.table_name
LEFT JOIN ttype t ON c."database" = t.db_name AND c."table" = t.table_name
WHERE f.db_name IS NULL
