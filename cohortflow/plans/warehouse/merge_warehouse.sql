WITH logs AS (SELECT false AS is_after, * FROM staged UNION ALL SELECT true, * FROM merged_staged),
active AS (FROM logs SEMI JOIN active_names USING (event_name)),
contents (table_name, is_after, content) AS (
    SELECT 'raw_events', false, to_json(r) FROM raw_events r
    UNION ALL SELECT 'raw_events', true, to_json(m) FROM merged m
    UNION ALL SELECT unnest(['stg_events', 'fact_events']), false, to_json(s) FROM staged s
    UNION ALL SELECT unnest(['stg_events', 'fact_events']), true, to_json(m) FROM merged_staged m
    UNION ALL SELECT 'dim_users', is_after,
                     json_array(user_id, country, device_type, min(event_ts_utc), max(event_ts_utc))
              FROM logs GROUP BY is_after, user_id, country, device_type
    UNION ALL SELECT DISTINCT 'daily_activity', is_after, json_array(user_id, event_ts_utc::DATE)
              FROM active
    UNION ALL SELECT 'signup_cohort', is_after, json_array(user_id, min(event_ts_utc)::DATE)
              FROM logs WHERE event_name = 'signup' GROUP BY is_after, user_id
    UNION ALL SELECT 'user_last_activity', is_after, json_array(user_id, max(event_ts_utc)::DATE)
              FROM active GROUP BY is_after, user_id
),
compared AS (
    SELECT table_name, bool_or(NOT is_after) AS was_there, bool_or(is_after) AS is_there
    FROM contents GROUP BY table_name, content
)
SELECT table_name, count(*) FILTER (was_there) AS rows_before,
       count(*) FILTER (is_there) AS rows_after, count(*) FILTER (NOT was_there) AS rows_added,
       count(*) FILTER (NOT is_there) AS rows_removed
FROM unnest(['raw_events', 'stg_events', 'fact_events', 'dim_users', 'daily_activity',
             'signup_cohort', 'user_last_activity']) AS names (table_name)
LEFT JOIN compared USING (table_name)
GROUP BY table_name
