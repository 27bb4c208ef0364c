SELECT user_id, first(country ORDER BY event_ts_utc, event_id) AS country,
       first(device_type ORDER BY event_ts_utc, event_id) AS device_type,
       min(event_ts_utc) AS first_seen_at, max(event_ts_utc) AS last_seen_at
FROM staged
GROUP BY user_id
