-- Listings of /Users and /FileStore/scripts of the latest source capture.
WITH o AS ({normalize_workspace_objects}),
sides AS ({latest_captures})
SELECT listed_path, file_name, file_path, file_type
FROM o JOIN sides s USING (workspace, captured_at)
WHERE s.side = 'source' AND listed_path IN ('/Users', '/FileStore/scripts')
