WITH o AS ({normalize_workspace_objects})
SELECT workspace, captured_at, file_path FROM o WHERE listed_path = '/Users' AND file_type = 'DIRECTORY'
