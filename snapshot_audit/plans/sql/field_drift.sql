WITH named AS (SELECT * FROM ({named_rows}) WHERE name IS NOT NULL),
single AS (
    SELECT kind, name FROM named GROUP BY kind, name
    HAVING count(*) FILTER (WHERE side = 'source') = 1 AND count(*) FILTER (WHERE side = 'target') = 1
),
fields AS (
    SELECT n.kind, n.name, n.side, f.i, f.pair[1] AS field, f.pair[2] AS value
    FROM named n JOIN single USING (kind, name),
         LATERAL (SELECT unnest(n.fields) AS pair, unnest(range(len(n.fields))) AS i) f
)
SELECT s.kind, s.name, s.field, s.value AS source_value, t.value AS target_value
FROM fields s JOIN fields t ON s.kind = t.kind AND s.name = t.name AND s.i = t.i
WHERE s.side = 'source' AND t.side = 'target' AND s.value IS DISTINCT FROM t.value
