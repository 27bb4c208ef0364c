SELECT count(*) AS total_rows, count(DISTINCT user_id) AS total_users,
       coalesce(string_agg(DISTINCT event_name, ',' ORDER BY event_name), '') AS event_names
FROM raw_events
