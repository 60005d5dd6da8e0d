SELECT instance_pool_name || '.json' AS file_name, CAST(config_json AS VARCHAR) AS config_json FROM ({pool_configs})
