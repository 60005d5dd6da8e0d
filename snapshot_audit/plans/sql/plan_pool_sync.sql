SELECT (SELECT workspace FROM ({latest_captures}) WHERE side = 'target') AS target_workspace,
       instance_pool_name, CAST(config_json AS VARCHAR) AS request_body
FROM ({pool_configs})
