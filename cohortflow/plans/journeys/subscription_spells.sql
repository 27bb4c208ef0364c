WITH changes AS (
    FROM staged WHERE event_name IN ('subscribe', 'cancel')
    QUALIFY event_name <> lag(event_name, 1, 'cancel') OVER (
        PARTITION BY user_id ORDER BY event_ts_utc, event_id)
)
SELECT user_id, (row_number() OVER timeline + 1) // 2 AS spell_number, event_ts_utc AS started_at,
       lead(event_ts_utc) OVER timeline AS ended_at,
       date_sub('microsecond', started_at, ended_at) / 8.64e10 AS days_subscribed
FROM changes
WINDOW timeline AS (PARTITION BY user_id ORDER BY event_ts_utc, event_id)
QUALIFY event_name = 'subscribe'
