SELECT workspace, captured_at, kind, listed_path, page_no,
       CAST(floor((epoch_us(fetched_at) - epoch_us(captured_at)) / 1000000) AS BIGINT) AS age_s, fetches
FROM ({effective_pages})
