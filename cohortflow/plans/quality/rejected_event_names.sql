SELECT event_name, count(*) AS event_count, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (user_id NOT IN (SELECT user_id FROM staged)) AS lost_users,
       min(event_ts_utc) AS first_seen_at, max(event_ts_utc) AS last_seen_at
FROM normalized ANTI JOIN known USING (event_name)
GROUP BY event_name
