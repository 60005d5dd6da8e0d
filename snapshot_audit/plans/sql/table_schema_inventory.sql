WITH d AS (
    SELECT DISTINCT ON (db_name, table_name, pos) db_name, table_name, pos, col_name, data_type
    FROM table_descriptions
),
ends AS (SELECT db_name, table_name, min(pos) AS end_pos FROM d WHERE col_name = '' GROUP BY ALL)
SELECT d.db_name, d.table_name,
       CAST(count(*) FILTER (WHERE e.end_pos IS NULL OR d.pos < e.end_pos) AS INTEGER) AS columns,
       coalesce(list_sort(list_distinct(list(d.data_type) FILTER (WHERE e.end_pos IS NULL OR d.pos < e.end_pos))), [])
           AS types
FROM d LEFT JOIN ends e USING (db_name, table_name)
GROUP BY d.db_name, d.table_name
