WITH history AS ({commit_history}),
actions AS ({file_actions}),
decisions AS ({latest_review_decisions}),
wanted AS (
    SELECT DISTINCT m.db_name, m.table_name
    FROM metastore_tables m JOIN decisions d
      ON lower(regexp_replace(m.db_name, '^\s+|\s+$', '', 'g')) = d.db_name
     AND lower(regexp_replace(m.table_name, '^\s+|\s+$', '', 'g')) = d.table_name
    WHERE NOT m.is_temporary AND d.decision = 'migrate'
),
last_action AS (
    SELECT db_name, table_name, path,
           arg_max(is_add, (version, CAST(is_add AS INTEGER), size)) AS live,
           arg_max(size, (version, CAST(is_add AS INTEGER), size)) AS size,
           max(version) AS version
    FROM actions GROUP BY ALL
),
logs AS (
    SELECT db_name, table_name, min(version) = 0 AND count(DISTINCT version) = max(version) + 1 AS log_complete
    FROM history GROUP BY ALL
)
SELECT db_name AS "database", table_name AS "table", path, size, version AS added_version, log_complete
FROM last_action JOIN wanted USING (db_name, table_name) JOIN logs USING (db_name, table_name)
WHERE live
