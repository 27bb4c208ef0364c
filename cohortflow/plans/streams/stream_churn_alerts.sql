WITH days AS (
    SELECT DISTINCT user_id, event_ts_utc::DATE AS day
    FROM timely SEMI JOIN active_names USING (event_name)
)
SELECT user_id, day AS last_active_date, day + 30 AS churn_date
FROM days a
WHERE day + 32 <= (SELECT max(received_at)::DATE FROM event_feed)
  AND NOT EXISTS (FROM days b WHERE b.user_id = a.user_id AND b.day - a.day BETWEEN 1 AND 30)
