WITH RECURSIVE o AS (SELECT * FROM ({normalize_workspace_objects})),
sides AS ({latest_captures}),
reach(workspace, captured_at, node) AS (
    SELECT o.workspace, o.captured_at, o.file_path FROM o JOIN sides USING (workspace, captured_at)
    WHERE o.listed_path = '/Users' AND o.file_type = 'DIRECTORY'
    UNION
    SELECT o.workspace, o.captured_at, o.file_path
    FROM reach r JOIN o ON o.workspace = r.workspace AND o.captured_at = r.captured_at AND o.listed_path = r.node
    WHERE o.file_type = 'DIRECTORY'
),
files AS (
    SELECT o.*, s.side FROM o JOIN sides s USING (workspace, captured_at)
    WHERE o.file_type IS NOT NULL AND o.file_type <> 'DIRECTORY'
      AND EXISTS (SELECT 1 FROM reach r WHERE r.workspace = o.workspace AND r.captured_at = o.captured_at
                                         AND r.node = o.listed_path)
)
SELECT file_name, file_path, file_type FROM files WHERE side = 'source'
EXCEPT ALL
SELECT file_name, file_path, file_type FROM files WHERE side = 'target'
