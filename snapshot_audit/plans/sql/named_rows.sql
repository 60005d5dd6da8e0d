-- Every normalised row of the latest source and target captures, with its kind, name and side.
WITH sides AS ({latest_captures}),
rows AS (
    SELECT workspace, captured_at, 'users' AS kind, userName AS name,
           to_json(struct_pack(displayName, userName, active)) AS r,
           [['displayName', displayName], ['userName', userName], ['active', CAST(active AS VARCHAR)]] AS fields
    FROM ({normalize_users})
    UNION ALL
    SELECT workspace, captured_at, 'groups', displayName, to_json(struct_pack(displayName)),
           [['displayName', displayName]]
    FROM ({normalize_groups})
    UNION ALL
    SELECT workspace, captured_at, 'secret_scopes', name,
           to_json(struct_pack(name, databricks_scope, azure_keyvault_scope, keyvault_resource_id, keyvault_dns_name)),
           [['name', name], ['databricks_scope', databricks_scope], ['azure_keyvault_scope', azure_keyvault_scope],
            ['keyvault_resource_id', keyvault_resource_id], ['keyvault_dns_name', keyvault_dns_name]]
    FROM ({normalize_secret_scopes})
    UNION ALL
    SELECT workspace, captured_at, 'instance_pools', name,
           to_json(struct_pack(name, min_idle_instances, node_type_id, autotermination_minutes,
                               instance_availability, elastic_disk_enabled)),
           [['name', name], ['min_idle_instances', CAST(min_idle_instances AS VARCHAR)],
            ['node_type_id', node_type_id], ['autotermination_minutes', CAST(autotermination_minutes AS VARCHAR)],
            ['instance_availability', instance_availability],
            ['elastic_disk_enabled', CAST(elastic_disk_enabled AS VARCHAR)]]
    FROM ({normalize_instance_pools})
    UNION ALL
    SELECT workspace, captured_at, 'clusters', cluster_name,
           to_json(struct_pack(cluster_name, dbr_version, first_on_demand, availability, autotermination_minutes,
                               instance_type)),
           [['cluster_name', cluster_name], ['dbr_version', dbr_version],
            ['first_on_demand', CAST(first_on_demand AS VARCHAR)], ['availability', availability],
            ['autotermination_minutes', CAST(autotermination_minutes AS VARCHAR)], ['instance_type', instance_type]]
    FROM ({normalize_clusters})
    UNION ALL
    SELECT workspace, captured_at, 'jobs', job_name,
           to_json(struct_pack(job_name, job_type, job_format, cron_schedule, timezone, timeout_seconds)),
           [['job_name', job_name], ['job_type', job_type], ['job_format', job_format],
            ['cron_schedule', cron_schedule], ['timezone', timezone],
            ['timeout_seconds', CAST(timeout_seconds AS VARCHAR)]]
    FROM ({normalize_jobs})
    UNION ALL
    SELECT workspace, captured_at, 'objects', file_path, to_json(struct_pack(file_name, file_path, file_type)),
           [['file_name', file_name], ['file_path', file_path], ['file_type', file_type]]
    FROM ({normalize_workspace_objects})
)
SELECT rows.*, s.side FROM rows JOIN sides s USING (workspace, captured_at)
