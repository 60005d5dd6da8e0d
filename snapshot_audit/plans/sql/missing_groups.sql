WITH n AS ({normalize_groups}),
sides AS ({latest_captures}),
src AS (SELECT displayName FROM n JOIN sides s USING (workspace, captured_at) WHERE s.side = 'source'),
tgt AS (SELECT displayName FROM n JOIN sides s USING (workspace, captured_at) WHERE s.side = 'target')
SELECT displayName AS missing_group FROM src
WHERE NOT EXISTS (SELECT 1 FROM tgt WHERE tgt.displayName IS NOT DISTINCT FROM src.displayName)
