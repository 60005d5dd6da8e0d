-- One row per commit file (20-digit version inside _delta_log) of the transaction log lines.
WITH lines AS (
    SELECT
        regexp_extract(log_file, '^(?:.*/)?([^/]+)/([^/]+)/_delta_log/([0-9]{20})\.json$', 1) AS db_name,
        regexp_extract(log_file, '^(?:.*/)?([^/]+)/([^/]+)/_delta_log/([0-9]{20})\.json$', 2) AS table_name,
        CAST(regexp_extract(log_file, '^(?:.*/)?([^/]+)/([^/]+)/_delta_log/([0-9]{20})\.json$', 3) AS BIGINT) AS version,
        line_no,
        file_modified_at,
        json_type(line, '$.commitInfo') = 'OBJECT' AS is_info,
        CAST(json_extract(line, '$.commitInfo.timestamp') AS BIGINT) AS info_ms,
        json_extract_string(line, '$.commitInfo.operation') AS operation,
        json_extract_string(line, '$.commitInfo.userName') AS user_name
    FROM txn_log_lines
    WHERE regexp_matches(log_file, '^(?:.*/)?([^/]+)/([^/]+)/_delta_log/([0-9]{20})\.json$')
),
files AS (
    SELECT
        db_name, table_name, version,
        arg_min_null(info_ms, line_no) FILTER (WHERE is_info) AS info_ms,
        arg_min_null(operation, line_no) FILTER (WHERE is_info) AS operation,
        arg_min_null(user_name, line_no) FILTER (WHERE is_info) AS user_name,
        max(file_modified_at) AS file_modified_at
    FROM lines
    GROUP BY db_name, table_name, version
)
SELECT
    db_name, table_name, version,
    coalesce(make_timestamp(info_ms * 1000), make_timestamp(epoch_us(file_modified_at) // 1000 * 1000)) AS commit_ts,
    operation, user_name
FROM files
