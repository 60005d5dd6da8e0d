WITH n AS ({normalize_secret_scopes}),
sides AS ({latest_captures})
SELECT name, databricks_scope, azure_keyvault_scope, keyvault_resource_id, keyvault_dns_name FROM n JOIN sides s USING (workspace, captured_at) WHERE s.side = 'source'
EXCEPT ALL
SELECT name, databricks_scope, azure_keyvault_scope, keyvault_resource_id, keyvault_dns_name FROM n JOIN sides s USING (workspace, captured_at) WHERE s.side = 'target'
