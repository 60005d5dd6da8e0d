WITH eff AS ({effective_pages}),
pages AS (SELECT workspace, captured_at, kind, count(*) AS pages, count(*) FILTER (WHERE page_id IS NULL) AS failed_pages
          FROM eff GROUP BY ALL),
records AS (SELECT workspace, captured_at, kind, count(*) AS records FROM ({listing_records}) GROUP BY ALL),
loaded AS (
    SELECT workspace, captured_at, 'users' AS kind, count(*) AS loaded FROM ({normalize_users}) GROUP BY ALL
    UNION ALL SELECT workspace, captured_at, 'groups', count(*) FROM ({normalize_groups}) GROUP BY ALL
    UNION ALL SELECT workspace, captured_at, 'secret_scopes', count(*) FROM ({normalize_secret_scopes}) GROUP BY ALL
    UNION ALL SELECT workspace, captured_at, 'instance_pools', count(*) FROM ({normalize_instance_pools}) GROUP BY ALL
    UNION ALL SELECT workspace, captured_at, 'clusters', count(*) FROM ({normalize_clusters}) GROUP BY ALL
    UNION ALL SELECT workspace, captured_at, 'jobs', count(*) FROM ({normalize_jobs}) GROUP BY ALL
    UNION ALL SELECT workspace, captured_at, 'objects', count(*) FROM ({normalize_workspace_objects}) GROUP BY ALL
)
SELECT p.workspace, p.captured_at, p.kind, p.pages, p.failed_pages,
       CAST(coalesce(r.records, 0) AS BIGINT) AS records, CAST(coalesce(l.loaded, 0) AS BIGINT) AS loaded,
       CAST(coalesce(r.records, 0) - coalesce(l.loaded, 0) AS BIGINT) AS quarantined
FROM pages p
LEFT JOIN records r USING (workspace, captured_at, kind)
LEFT JOIN loaded l USING (workspace, captured_at, kind)
