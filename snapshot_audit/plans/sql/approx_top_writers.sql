-- Writers with at least one percent of all commits, with their (exact) commit counts.
WITH history AS ({commit_history}),
total AS (SELECT count(*) AS n FROM history)
SELECT user_name, CAST(count(*) AS DOUBLE) AS estimated_commits
FROM history
WHERE user_name IS NOT NULL
GROUP BY user_name
HAVING count(*) >= 0.01 * (SELECT n FROM total)
