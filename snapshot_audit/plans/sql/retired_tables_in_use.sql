WITH history AS ({commit_history}),
decisions AS ({latest_review_decisions}),
commits AS (
    SELECT lower(regexp_replace(db_name, '^\s+|\s+$', '', 'g')) AS db_name,
           lower(regexp_replace(table_name, '^\s+|\s+$', '', 'g')) AS table_name, commit_ts, user_name
    FROM history
)
SELECT db_name, table_name, d.reviewed_at AS decided_at, count(*) AS commits_after,
       count(DISTINCT user_name) AS writers, max(commit_ts) AS last_commit_ts
FROM commits JOIN decisions d USING (db_name, table_name)
WHERE d.decision = 'retire' AND commit_ts > d.reviewed_at
GROUP BY ALL
