WITH o AS ({normalize_workspace_objects}),
homes AS (SELECT DISTINCT workspace, captured_at, file_path AS home FROM o
          WHERE listed_path = '/Users' AND file_type = 'DIRECTORY')
SELECT o.workspace, o.captured_at, o.file_name, o.file_path, o.file_type
FROM o
WHERE o.file_type IS NOT NULL AND o.file_type <> 'DIRECTORY'
  AND EXISTS (SELECT 1 FROM homes h WHERE h.workspace = o.workspace AND h.captured_at = o.captured_at
                                      AND h.home = o.listed_path)
