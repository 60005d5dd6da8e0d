WITH n AS ({normalize_clusters}),
sides AS ({latest_captures})
SELECT cluster_name, dbr_version, first_on_demand, availability, autotermination_minutes, instance_type FROM n JOIN sides s USING (workspace, captured_at) WHERE s.side = 'source'
EXCEPT ALL
SELECT cluster_name, dbr_version, first_on_demand, availability, autotermination_minutes, instance_type FROM n JOIN sides s USING (workspace, captured_at) WHERE s.side = 'target'
