WITH users AS (SELECT * FROM ({normalize_users}) WHERE userName IS NOT NULL),
inactive AS (
    SELECT workspace, captured_at, userName AS user_name FROM users
    GROUP BY ALL HAVING bool_and(coalesce(active = false, false))
),
homes AS (SELECT DISTINCT workspace, captured_at, file_path AS home FROM ({user_homes})),
files AS ({user_home_files}),
objs AS ({normalize_workspace_objects}),
home_files AS (
    SELECT o.workspace, o.captured_at, o.listed_path AS home, count(*) AS files,
           count(*) FILTER (WHERE o.file_type = 'NOTEBOOK') AS notebooks
    FROM objs o JOIN homes h ON o.workspace = h.workspace AND o.captured_at = h.captured_at AND o.listed_path = h.home
    WHERE o.file_type IS NOT NULL AND o.file_type <> 'DIRECTORY'
    GROUP BY ALL
)
SELECT i.workspace, i.captured_at, i.user_name,
       CAST(coalesce(f.files, 0) AS BIGINT) AS files, CAST(coalesce(f.notebooks, 0) AS BIGINT) AS notebooks
FROM inactive i
JOIN homes h ON h.workspace = i.workspace AND h.captured_at = i.captured_at AND h.home = '/Users/' || i.user_name
LEFT JOIN home_files f ON f.workspace = i.workspace AND f.captured_at = i.captured_at AND f.home = h.home
