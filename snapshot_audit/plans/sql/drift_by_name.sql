WITH named AS ({named_rows}),
counts AS (
    SELECT kind, name, r, count(*) FILTER (WHERE side = 'source') AS m, count(*) FILTER (WHERE side = 'target') AS n
    FROM named GROUP BY kind, name, r
)
SELECT kind, name,
       CASE WHEN sum(n) = 0 THEN 'missing' WHEN sum(m) = 0 THEN 'extra' WHEN bool_and(m = n) THEN 'same'
            ELSE 'changed' END AS status,
       CAST(sum(m) AS BIGINT) AS source_rows, CAST(sum(n) AS BIGINT) AS target_rows
FROM counts
GROUP BY kind, name
