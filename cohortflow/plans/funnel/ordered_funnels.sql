WITH RECURSIVE numbered AS (
    SELECT funnel_name, step_index, lower(trim(event_name, ' ')) AS event_name,
           row_number() OVER (PARTITION BY funnel_name ORDER BY step_index) AS place
    FROM funnel_steps
),
timeline AS MATERIALIZED (
    SELECT user_id, event_name, event_ts_utc,
           row_number() OVER (PARTITION BY user_id ORDER BY event_ts_utc, event_id) AS n
    FROM normalized
),
reached AS (
    SELECT funnel_name, place, user_id, min(event_ts_utc) AS entered_at, min(n) AS n
    FROM numbered JOIN timeline USING (event_name) WHERE place = 1 GROUP BY ALL
    UNION ALL
    SELECT r.funnel_name, s.place, r.user_id, r.entered_at, min(t.n)
    FROM reached r
    JOIN numbered s ON s.funnel_name = r.funnel_name AND s.place = r.place + 1
    JOIN timeline t ON t.user_id = r.user_id AND t.event_name = s.event_name AND t.n > r.n
     AND t.event_ts_utc <= r.entered_at + INTERVAL 720 HOUR
    GROUP BY ALL
),
counted AS (
    SELECT funnel_name, step_index, event_name, count(user_id) AS users,
           max(count(user_id)) OVER (PARTITION BY funnel_name) AS entered
    FROM numbered LEFT JOIN reached USING (funnel_name, place)
    GROUP BY funnel_name, step_index, event_name
)
SELECT * EXCLUDE (entered), pct(users, entered) AS pct_of_entered FROM counted
