-- Days whose commits, and silences whose length, lie more than 3 standard deviations above the table's own mean.
WITH history AS ({commit_history}),
daily AS (SELECT db_name, table_name, CAST(commit_ts AS DATE) AS day, count(*) AS commits FROM history GROUP BY ALL),
days AS (
    SELECT *, coalesce(lead(day) OVER (PARTITION BY db_name, table_name ORDER BY day),
                       (SELECT max(day) + 1 FROM daily)) - day - 1 AS silent
    FROM daily
),
stats AS (
    SELECT db_name, table_name, max(day) - min(day) + 1 AS span, count(*) AS n,
           sum(commits) / span AS burst_mean, sqrt(greatest(sum(commits * commits) / span - burst_mean ** 2, 0)) AS burst_stddev,
           sum(silent) / n AS silence_mean, sqrt(greatest(sum(silent * silent) / n - silence_mean ** 2, 0)) AS silence_stddev
    FROM days GROUP BY ALL
),
both_kinds AS (
    SELECT db_name, table_name, 'burst' AS change, day, commits AS amount, burst_mean AS mean, burst_stddev AS stddev
    FROM days JOIN stats USING (db_name, table_name)
    UNION ALL
    SELECT db_name, table_name, 'silence', day + 1, silent, silence_mean, silence_stddev
    FROM days JOIN stats USING (db_name, table_name)
)
SELECT *, (amount - 1 - mean) / stddev AS z_score FROM both_kinds
WHERE stddev > 0 AND (amount - 1 - mean) / stddev > 3
