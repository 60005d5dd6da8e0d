WITH history AS ({commit_history}),
actions AS ({file_actions}),
per_commit AS (
    SELECT db_name, table_name, version,
           count(*) FILTER (WHERE is_add) AS files_added,
           sum(size) FILTER (WHERE is_add) AS bytes_added,
           sum(num_records) FILTER (WHERE is_add) AS rows_added,
           count(*) FILTER (WHERE NOT is_add) AS files_removed
    FROM actions GROUP BY ALL
)
SELECT h.db_name, h.table_name, CAST(date_trunc('month', h.commit_ts) AS DATE) AS month,
       CAST(coalesce(sum(p.files_added), 0) AS BIGINT) AS files_added,
       CAST(coalesce(sum(p.bytes_added), 0) AS BIGINT) AS bytes_added,
       CAST(sum(p.rows_added) AS BIGINT) AS rows_added,
       CAST(coalesce(sum(p.files_removed), 0) AS BIGINT) AS files_removed
FROM history h LEFT JOIN per_commit p USING (db_name, table_name, version)
GROUP BY ALL
