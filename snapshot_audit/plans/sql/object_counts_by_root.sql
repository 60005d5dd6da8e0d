WITH o AS ({normalize_workspace_objects}),
s AS (SELECT *, list_filter(string_split(file_path, '/'), lambda x: x <> '') AS segs FROM o)
SELECT workspace, captured_at,
       '/' || array_to_string(segs[1:2], '/') AS root,
       file_type, count(*) AS objects, count(DISTINCT file_path) AS distinct_paths
FROM s
GROUP BY ALL
