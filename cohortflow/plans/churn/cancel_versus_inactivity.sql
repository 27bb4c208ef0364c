WITH subscribers AS (
    SELECT user_id, count(*) OVER () AS everyone,
           (last(event_name ORDER BY event_ts_utc, event_id) = 'cancel')::INTEGER AS is_cancelled
    FROM staged WHERE event_name IN ('subscribe', 'cancel')
    GROUP BY user_id HAVING bool_or(event_name = 'subscribe')
)
SELECT is_cancelled, is_churned, count(*) AS users, pct(users, everyone) AS share_pct
FROM subscribers JOIN flags USING (user_id)
GROUP BY is_cancelled, is_churned, everyone
