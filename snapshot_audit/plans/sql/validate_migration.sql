-- One verdict per migration check between the latest source and target captures.
WITH sides AS ({latest_captures}),
pages AS (SELECT e.* FROM ({effective_pages}) e JOIN sides s USING (workspace, captured_at)),
recs AS (SELECT r.* FROM ({listing_records}) r JOIN sides s USING (workspace, captured_at)),
objs AS (SELECT o.* FROM ({normalize_workspace_objects}) o JOIN sides s USING (workspace, captured_at)),
homes AS (SELECT DISTINCT workspace, captured_at, file_path AS home FROM objs
          WHERE listed_path = '/Users' AND file_type = 'DIRECTORY'),
read_paths AS (
    SELECT 'init_scripts' AS check_name, workspace, captured_at, '/FileStore/scripts' AS listed_path FROM sides
    UNION ALL SELECT 'user_notebooks', workspace, captured_at, '/Users' FROM sides
    UNION ALL SELECT 'user_notebooks', workspace, captured_at, home FROM homes
),
failed AS (
    SELECT kind AS check_name, count(*) FILTER (WHERE page_id IS NULL) AS failed
    FROM pages WHERE kind <> 'objects' GROUP BY 1
    UNION ALL
    SELECT rp.check_name, count(*) FILTER (WHERE p.page_id IS NULL)
    FROM pages p JOIN (SELECT DISTINCT * FROM read_paths) rp
      ON p.kind = 'objects' AND p.workspace = rp.workspace AND p.captured_at = rp.captured_at
     AND p.listed_path = rp.listed_path
    GROUP BY 1
),
record_counts AS (
    SELECT kind AS check_name, count(*) AS n FROM recs WHERE kind <> 'objects' GROUP BY 1
    UNION ALL
    SELECT rp.check_name, count(*) FROM recs r JOIN (SELECT DISTINCT * FROM read_paths) rp
      ON r.kind = 'objects' AND r.workspace = rp.workspace AND r.captured_at = rp.captured_at
     AND r.listed_path = rp.listed_path
    GROUP BY 1
),
good_counts AS (
    SELECT 'users' AS check_name, count(*) AS n FROM ({normalize_users}) x JOIN sides USING (workspace, captured_at)
    UNION ALL SELECT 'groups', count(*) FROM ({normalize_groups}) x JOIN sides USING (workspace, captured_at)
    UNION ALL SELECT 'secret_scopes', count(*) FROM ({normalize_secret_scopes}) x JOIN sides USING (workspace, captured_at)
    UNION ALL SELECT 'instance_pools', count(*) FROM ({normalize_instance_pools}) x JOIN sides USING (workspace, captured_at)
    UNION ALL SELECT 'clusters', count(*) FROM ({normalize_clusters}) x JOIN sides USING (workspace, captured_at)
    UNION ALL SELECT 'jobs', count(*) FROM ({normalize_jobs}) x JOIN sides USING (workspace, captured_at)
    UNION ALL
    SELECT rp.check_name, count(*) FROM objs o JOIN (SELECT DISTINCT * FROM read_paths) rp
      ON o.workspace = rp.workspace AND o.captured_at = rp.captured_at AND o.listed_path = rp.listed_path
    GROUP BY 1
),
missing AS (
    SELECT 'secret_scopes' AS check_name, count(*) AS n FROM ({diff_secret_scopes})
    UNION ALL SELECT 'instance_pools', count(*) FROM ({diff_instance_pools})
    UNION ALL SELECT 'clusters', count(*) FROM ({diff_clusters})
    UNION ALL SELECT 'jobs', count(*) FROM ({diff_jobs})
    UNION ALL SELECT 'groups', count(*) FROM ({missing_groups})
    UNION ALL SELECT 'users', count(*) FROM ({diff_users})
    UNION ALL SELECT 'init_scripts', count(*) FROM ({diff_init_scripts})
    UNION ALL SELECT 'user_notebooks', count(*) FROM ({diff_user_notebooks})
),
checks AS (
    SELECT * FROM (VALUES ('secret_scopes'), ('instance_pools'), ('clusters'), ('jobs'), ('groups'), ('users'),
                          ('init_scripts'), ('user_notebooks')) AS t(check_name)
)
SELECT c.check_name,
       CASE WHEN coalesce(f.failed, 0) > 0 THEN NULL ELSE m.n END AS missing_rows,
       CAST(coalesce(rc.n, 0) - coalesce(g.n, 0) AS BIGINT) AS quarantined,
       CASE WHEN coalesce(f.failed, 0) > 0 THEN 'error' WHEN m.n = 0 THEN 'match' ELSE 'mismatch' END AS verdict
FROM checks c
LEFT JOIN (SELECT check_name, sum(failed) AS failed FROM failed GROUP BY 1) f USING (check_name)
LEFT JOIN (SELECT check_name, sum(n) AS n FROM record_counts GROUP BY 1) rc USING (check_name)
LEFT JOIN (SELECT check_name, sum(n) AS n FROM good_counts GROUP BY 1) g USING (check_name)
LEFT JOIN missing m USING (check_name)
