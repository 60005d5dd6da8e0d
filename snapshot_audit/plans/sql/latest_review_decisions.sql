WITH r AS (
    SELECT lower(regexp_replace(db_name, '^\s+|\s+$', '', 'g')) AS db_name,
           lower(regexp_replace(table_name, '^\s+|\s+$', '', 'g')) AS table_name,
           review_id, decision, reviewer, reviewed_at
    FROM table_reviews
)
SELECT db_name, table_name,
       arg_max_null(decision, (reviewed_at, review_id)) AS decision,
       arg_max_null(reviewer, (reviewed_at, review_id)) AS reviewer,
       max(reviewed_at) AS reviewed_at,
       count(*) AS reviews
FROM r
GROUP BY ALL
