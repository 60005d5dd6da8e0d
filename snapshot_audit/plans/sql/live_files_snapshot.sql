WITH history AS ({commit_history}),
actions AS ({file_actions}),
last_action AS (
    SELECT db_name, table_name, path,
           arg_max(is_add, (version, CAST(is_add AS INTEGER), size)) AS live,
           arg_max(size, (version, CAST(is_add AS INTEGER), size)) AS size
    FROM actions GROUP BY ALL
),
live AS (
    SELECT db_name, table_name, count(*) AS live_files, sum(size) AS live_bytes
    FROM last_action WHERE live GROUP BY ALL
)
SELECT h.db_name, h.table_name, max(h.version) AS latest_version,
       CAST(coalesce(any_value(l.live_files), 0) AS BIGINT) AS live_files,
       CAST(coalesce(any_value(l.live_bytes), 0) AS BIGINT) AS live_bytes
FROM history h LEFT JOIN live l USING (db_name, table_name)
GROUP BY h.db_name, h.table_name
