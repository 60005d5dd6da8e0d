WITH history AS ({commit_history}),
per_table AS (SELECT db_name, table_name, count(*) AS commits FROM history GROUP BY ALL),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY commits DESC, db_name, table_name) AS INTEGER) AS rank,
           db_name, table_name, commits,
           commits / (SELECT count(*) FROM history) AS share
    FROM per_table
)
SELECT * FROM ranked WHERE rank <= 20
