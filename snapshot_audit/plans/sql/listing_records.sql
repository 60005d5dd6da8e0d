-- One row per record (as JSON) of every effective page, repeats kept.
WITH eff AS ({effective_pages}),
arrays AS (
    SELECT page_id, workspace, captured_at, kind, listed_path, page_no,
           CASE kind WHEN 'users' THEN 'Resources' WHEN 'groups' THEN 'Resources' WHEN 'secret_scopes' THEN 'scopes'
                ELSE kind END AS envelope,
           body
    FROM eff
    WHERE page_id IS NOT NULL
)
SELECT page_id, workspace, captured_at, kind, listed_path, page_no,
       unnest(CAST(json_extract(body, '$."' || envelope || '"') AS JSON[])) AS rec
FROM arrays
WHERE json_type(body, '$."' || envelope || '"') = 'ARRAY'
