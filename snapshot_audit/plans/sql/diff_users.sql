WITH n AS ({normalize_users}),
sides AS ({latest_captures})
SELECT displayName, userName, active FROM n JOIN sides s USING (workspace, captured_at) WHERE s.side = 'source'
EXCEPT ALL
SELECT displayName, userName, active FROM n JOIN sides s USING (workspace, captured_at) WHERE s.side = 'target'
