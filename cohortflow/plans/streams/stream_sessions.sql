WITH marked AS (
    SELECT *, event_ts_utc - INTERVAL 30 MINUTE
        <= lag(event_ts_utc) OVER (PARTITION BY user_id ORDER BY event_ts_utc) AS continues
    FROM timely WHERE event_id IS NOT NULL
),
assigned AS (
    SELECT *, max(event_ts_utc) FILTER (continues IS NOT TRUE) OVER (
        PARTITION BY user_id ORDER BY event_ts_utc) AS session_start
    FROM marked
)
SELECT user_id, session_start, max(event_ts_utc) AS session_end,
       count(DISTINCT event_id) AS event_count
FROM assigned
GROUP BY ALL
