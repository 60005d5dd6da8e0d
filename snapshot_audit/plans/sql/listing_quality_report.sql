WITH eff AS ({effective_pages})
SELECT workspace, captured_at, kind,
       CAST(sum(fetches) AS BIGINT) AS fetches,
       CAST(sum(error_fetches) AS BIGINT) AS error_fetches,
       CAST(sum(malformed_fetches) AS BIGINT) AS malformed_fetches,
       count(*) AS pages,
       count(*) FILTER (WHERE fetches > 1) AS retried_pages,
       count(*) FILTER (WHERE page_id IS NULL) AS failed_pages,
       CAST(max(floor((epoch_us(fetched_at) - epoch_us(first_fetched_at)) / 1000000.0))
            FILTER (WHERE page_id IS NOT NULL) AS BIGINT) AS max_retry_delay_s
FROM eff
GROUP BY ALL
