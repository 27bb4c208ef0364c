WITH RECURSIVE landed AS MATERIALIZED (FROM staged WHERE event_name = 'landing_page'),
attempts AS (
    SELECT user_id, 1 AS attempt_number, min(event_ts_utc) AS started_at
    FROM landed GROUP BY user_id
    UNION ALL
    SELECT user_id, attempt_number + 1, min(event_ts_utc)
    FROM attempts JOIN landed USING (user_id)
    WHERE event_ts_utc > started_at + INTERVAL 720 HOUR
    GROUP BY user_id, attempt_number
)
SELECT user_id, attempt_number, started_at,
       count(*) FILTER (event_name = 'landing_page') AS landings,
       min(event_ts_utc) FILTER (event_name = 'subscribe') AS subscribed_at
FROM attempts JOIN staged USING (user_id)
WHERE event_ts_utc BETWEEN started_at AND started_at + INTERVAL 720 HOUR
GROUP BY ALL
