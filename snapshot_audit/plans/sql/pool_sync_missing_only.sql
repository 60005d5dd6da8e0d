WITH plan AS ({plan_pool_sync}),
sides AS ({latest_captures}),
target_names AS (SELECT DISTINCT name FROM ({normalize_instance_pools}) p JOIN sides s USING (workspace, captured_at)
                 WHERE s.side = 'target')
SELECT * FROM plan
WHERE NOT EXISTS (SELECT 1 FROM target_names t WHERE t.name IS NOT DISTINCT FROM plan.instance_pool_name)
