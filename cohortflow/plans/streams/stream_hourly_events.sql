SELECT date_trunc('hour', event_ts_utc) AS hour_start, event_name,
       count(DISTINCT event_id) AS event_count, count(DISTINCT user_id) AS users
FROM timely
WHERE event_id IS NOT NULL
GROUP BY ALL
