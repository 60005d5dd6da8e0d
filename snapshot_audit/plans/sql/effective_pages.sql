-- One row per listing page with its effective fetch: the latest status-200 fetch whose body is a JSON object.
WITH fetches AS (
    SELECT *,
           coalesce(status = 200 AND body IS NOT NULL
                    AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END, false) AS ok
    FROM listing_pages
)
SELECT workspace, captured_at, kind, listed_path, page_no,
       arg_max(page_id, (fetched_at, page_id)) FILTER (WHERE ok) AS page_id,
       arg_max(fetched_at, (fetched_at, page_id)) FILTER (WHERE ok) AS fetched_at,
       arg_max(body, (fetched_at, page_id)) FILTER (WHERE ok) AS body,
       count(*) AS fetches,
       count(*) FILTER (WHERE status <> 200) AS error_fetches,
       count(*) FILTER (WHERE status = 200 AND NOT ok) AS malformed_fetches,
       min(fetched_at) AS first_fetched_at
FROM fetches
GROUP BY workspace, captured_at, kind, listed_path, page_no
