SELECT 'raw_events' AS table_name, count(*) AS row_count FROM raw_events
UNION ALL SELECT 'stg_events', count(*) FROM staged
UNION ALL SELECT 'fact_events', count(*) FROM staged
UNION ALL SELECT 'dim_users', count(*) FROM user_combinations
UNION ALL SELECT 'daily_activity', count(*) FROM active_days
UNION ALL SELECT 'signup_cohort', count(*) FROM signups
UNION ALL SELECT 'user_last_activity', count(*) FROM flags
