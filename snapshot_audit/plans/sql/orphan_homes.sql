WITH homes AS (SELECT DISTINCT * FROM ({user_homes})),
users AS (SELECT DISTINCT workspace, captured_at, userName FROM ({normalize_users}) WHERE userName IS NOT NULL)
SELECT h.workspace, h.captured_at, h.file_path, regexp_extract(h.file_path, '([^/]*)$', 1) AS home_user
FROM homes h
WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.workspace = h.workspace AND u.captured_at = h.captured_at
                                          AND u.userName = regexp_extract(h.file_path, '([^/]*)$', 1))
