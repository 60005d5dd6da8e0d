WITH p AS ({normalize_instance_pools})
SELECT workspace, captured_at, node_type_id, count(*) AS pools,
       CAST(sum(min_idle_instances) AS BIGINT) AS min_idle_total,
       count(*) FILTER (WHERE elastic_disk_enabled) AS elastic_pools
FROM p
GROUP BY ALL
