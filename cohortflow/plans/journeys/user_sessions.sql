WITH marked AS (
    SELECT *, event_ts_utc - INTERVAL 30 MINUTE <= lag(event_ts_utc) OVER (
        PARTITION BY user_id ORDER BY event_ts_utc, event_id) AS continues
    FROM staged
),
numbered AS (
    SELECT *, sum((continues IS NOT TRUE)::INTEGER) OVER (
        PARTITION BY user_id ORDER BY event_ts_utc, event_id)::BIGINT AS session_number
    FROM marked
)
SELECT user_id, session_number, min(event_ts_utc) AS session_start,
       max(event_ts_utc) AS session_end, count(*) AS event_count,
       first(event_name ORDER BY event_ts_utc, event_id) AS entry_event,
       last(event_name ORDER BY event_ts_utc, event_id) AS exit_event,
       bool_or(event_name = 'subscribe') AS subscribed
FROM numbered
GROUP BY ALL
