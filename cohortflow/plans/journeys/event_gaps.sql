SELECT event_id, user_id, event_name, event_ts_utc,
       date_sub('microsecond', event_ts_utc, lead(event_ts_utc) OVER timeline) / 1e6
           AS seconds_to_next
FROM staged
WINDOW timeline AS (PARTITION BY user_id ORDER BY event_ts_utc, event_id)
