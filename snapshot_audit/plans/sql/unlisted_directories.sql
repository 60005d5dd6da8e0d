WITH o AS ({normalize_workspace_objects}),
listed AS (SELECT DISTINCT workspace, captured_at, listed_path FROM listing_pages WHERE kind = 'objects')
SELECT DISTINCT o.workspace, o.captured_at, o.file_path,
       CAST(len(list_filter(string_split(o.file_path, '/'), lambda x: x <> '')) AS INTEGER) AS depth
FROM o
WHERE o.file_type = 'DIRECTORY'
  AND NOT EXISTS (SELECT 1 FROM listed l WHERE l.workspace = o.workspace AND l.captured_at = o.captured_at
                                          AND l.listed_path = o.file_path)
