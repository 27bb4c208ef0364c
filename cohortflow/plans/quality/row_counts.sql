SELECT 'stg_events' AS table_name, count(*) AS row_count FROM staged
UNION ALL SELECT 'dim_users', count(*) FROM user_combinations
UNION ALL SELECT 'fact_events', count(*) FROM staged
