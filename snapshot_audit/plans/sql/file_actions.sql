-- add / remove actions of commit files, one per (log_file, line_no).
SELECT DISTINCT ON (log_file, line_no)
    regexp_extract(log_file, '^(?:.*/)?([^/]+)/([^/]+)/_delta_log/([0-9]{20})\.json$', 1) AS db_name,
    regexp_extract(log_file, '^(?:.*/)?([^/]+)/([^/]+)/_delta_log/([0-9]{20})\.json$', 2) AS table_name,
    CAST(regexp_extract(log_file, '^(?:.*/)?([^/]+)/([^/]+)/_delta_log/([0-9]{20})\.json$', 3) AS BIGINT) AS version,
    log_file, line_no,
    coalesce(json_type(line, '$.add') = 'OBJECT', false) AS is_add,
    coalesce(json_extract_string(line, '$.add.path'), json_extract_string(line, '$.remove.path')) AS path,
    CAST(json_extract(line, '$.add.size') AS BIGINT) AS size,
    CAST(json_extract(json_extract_string(line, '$.add.stats'), '$.numRecords') AS BIGINT) AS num_records
FROM txn_log_lines
WHERE regexp_matches(log_file, '^(?:.*/)?([^/]+)/([^/]+)/_delta_log/([0-9]{20})\.json$')
  AND (json_type(line, '$.add') = 'OBJECT' OR json_type(line, '$.remove') = 'OBJECT')
