WITH o AS ({normalize_workspace_objects}),
sides AS ({latest_captures})
SELECT file_name, file_path, file_type FROM o JOIN sides s USING (workspace, captured_at)
WHERE s.side = 'source' AND listed_path = '/FileStore/scripts'
EXCEPT ALL
SELECT file_name, file_path, file_type FROM o JOIN sides s USING (workspace, captured_at)
WHERE s.side = 'target' AND listed_path = '/FileStore/scripts'
