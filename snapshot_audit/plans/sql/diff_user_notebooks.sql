WITH f AS ({user_home_files}),
sides AS ({latest_captures})
SELECT file_name, file_path, file_type FROM f JOIN sides s USING (workspace, captured_at) WHERE s.side = 'source'
EXCEPT ALL
SELECT file_name, file_path, file_type FROM f JOIN sides s USING (workspace, captured_at) WHERE s.side = 'target'
