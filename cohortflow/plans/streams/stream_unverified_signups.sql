SELECT *
FROM (SELECT DISTINCT user_id, event_ts_utc AS signup_time, signup_time + INTERVAL 24 HOUR AS due_at
      FROM timely WHERE event_name = 'signup') s
WHERE due_at + INTERVAL 24 HOUR < (SELECT max(received_at) FROM event_feed)
  AND NOT EXISTS (FROM timely v WHERE v.user_id = s.user_id AND v.event_name = 'verify_email'
                  AND v.event_ts_utc BETWEEN signup_time AND due_at)
