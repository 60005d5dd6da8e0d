WITH lines AS (
    SELECT
        regexp_extract(log_file, '^(?:.*/)?([^/]+)/([^/]+)/_delta_log/([0-9]{20})\.json$', 1) AS db_name,
        regexp_extract(log_file, '^(?:.*/)?([^/]+)/([^/]+)/_delta_log/([0-9]{20})\.json$', 2) AS table_name,
        CAST(regexp_extract(log_file, '^(?:.*/)?([^/]+)/([^/]+)/_delta_log/([0-9]{20})\.json$', 3) AS BIGINT) AS version,
        line_no, file_modified_at,
        json_type(line, '$.commitInfo') = 'OBJECT' AS is_info,
        CAST(json_extract(line, '$.commitInfo.timestamp') AS BIGINT) AS info_ms
    FROM txn_log_lines
    WHERE regexp_matches(log_file, '^(?:.*/)?([^/]+)/([^/]+)/_delta_log/([0-9]{20})\.json$')
),
files AS (
    SELECT db_name, table_name, version,
           arg_min_null(info_ms, line_no) FILTER (WHERE is_info) AS info_ms,
           max(file_modified_at) AS file_modified_at
    FROM lines
    GROUP BY ALL
    HAVING bool_or(is_info)
),
lags AS (
    SELECT db_name, table_name,
           CAST(floor((epoch_us(file_modified_at) - info_ms * 1000) / 1000000.0) AS BIGINT) AS lag_s
    FROM files WHERE info_ms IS NOT NULL
)
SELECT db_name, table_name, count(*) AS files, min(lag_s) AS min_lag_s, max(lag_s) AS max_lag_s
FROM lags
GROUP BY ALL
