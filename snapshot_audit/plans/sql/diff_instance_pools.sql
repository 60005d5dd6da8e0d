WITH n AS ({normalize_instance_pools}),
sides AS ({latest_captures})
SELECT name, min_idle_instances, node_type_id, autotermination_minutes, instance_availability, elastic_disk_enabled FROM n JOIN sides s USING (workspace, captured_at) WHERE s.side = 'source'
EXCEPT ALL
SELECT name, min_idle_instances, node_type_id, autotermination_minutes, instance_availability, elastic_disk_enabled FROM n JOIN sides s USING (workspace, captured_at) WHERE s.side = 'target'
