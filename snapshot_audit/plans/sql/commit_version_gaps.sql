WITH history AS ({commit_history}),
prev AS (
    SELECT db_name, table_name, version,
           lag(version) OVER (PARTITION BY db_name, table_name ORDER BY version) AS previous_version
    FROM history
)
SELECT db_name, table_name, previous_version + 1 AS gap_start, version - 1 AS gap_end,
       version - previous_version - 1 AS missing
FROM prev
WHERE version - previous_version > 1
