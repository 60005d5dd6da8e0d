SELECT db_name, table_name, arg_min(data_type, pos) AS provider,
       coalesce(arg_min(data_type, pos) = 'delta', false) AS delta_format
FROM table_descriptions
WHERE col_name = 'Provider'
GROUP BY db_name, table_name
