-- The latest capture of the source (URL starting https://src-) and of the target (https://tgt-).
SELECT CASE WHEN starts_with(workspace, 'https://src-') THEN 'source' ELSE 'target' END AS side,
       workspace, max(captured_at) AS captured_at
FROM listing_pages
WHERE starts_with(workspace, 'https://src-') OR starts_with(workspace, 'https://tgt-')
GROUP BY ALL
