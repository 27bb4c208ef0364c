SELECT user_id, min(event_ts_utc) AS first_seen_at, max(event_ts_utc) AS last_seen_at,
       min(event_ts_utc) FILTER (event_name = 'signup') AS signup_time,
       min(event_ts_utc) FILTER (event_name = 'subscribe') AS subscribe_time,
       max(event_ts_utc::DATE) FILTER (event_name IN (FROM active_names)) AS last_active_date
FROM (FROM staged UNION ALL BY NAME FROM delivered)
GROUP BY user_id
