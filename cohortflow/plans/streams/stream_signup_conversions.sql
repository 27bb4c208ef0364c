SELECT user_id, min(event_ts_utc) FILTER (event_name = 'signup') AS signup_time,
       min(event_ts_utc) FILTER (event_name = 'subscribe') AS subscribe_time,
       date_sub('microsecond', signup_time, subscribe_time) / 3.6e9 AS hours_to_subscribe
FROM timely
GROUP BY user_id
HAVING subscribe_time <= signup_time + INTERVAL 720 HOUR
