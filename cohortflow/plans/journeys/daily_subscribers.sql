WITH changes AS (
    SELECT event_ts_utc::DATE AS event_date, (event_name = 'subscribe')::INTEGER AS state,
           state - lag(state, 1, 0) OVER (
               PARTITION BY user_id ORDER BY event_ts_utc, event_id) AS change
    FROM staged WHERE event_name IN ('subscribe', 'cancel')
),
calendar AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE
        AS event_date
    FROM changes
)
SELECT event_date, count(*) FILTER (change = 1) AS started, count(*) FILTER (change = -1) AS ended,
       sum(sum(change)) OVER (ORDER BY event_date)::BIGINT AS subscribers
FROM calendar LEFT JOIN changes USING (event_date)
GROUP BY event_date
