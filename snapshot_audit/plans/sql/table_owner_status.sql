WITH owners AS (
    SELECT db_name, table_name, arg_min(data_type, pos) AS owner
    FROM table_descriptions WHERE col_name = 'Owner' GROUP BY ALL
),
sides AS ({latest_captures}),
users AS (
    SELECT userName, bool_or(coalesce(active, false)) AS any_active
    FROM ({normalize_users}) u JOIN sides s USING (workspace, captured_at)
    WHERE s.side = 'source' AND userName IS NOT NULL
    GROUP BY ALL
)
SELECT o.db_name, o.table_name, o.owner,
       CASE WHEN u.any_active THEN 'active' WHEN u.userName IS NOT NULL THEN 'inactive' ELSE 'unknown' END
           AS owner_status
FROM owners o LEFT JOIN users u ON u.userName = o.owner
