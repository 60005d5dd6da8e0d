WITH named AS ({named_rows}),
counts AS (
    SELECT kind, r AS row_json, count(*) FILTER (WHERE side = 'source') AS m,
           count(*) FILTER (WHERE side = 'target') AS n
    FROM named GROUP BY kind, r
)
SELECT kind, row_json, CAST(m - n AS BIGINT) AS surplus FROM counts WHERE m > n
