WITH arrivals AS (
    SELECT step, min(event_ts_utc)::DATE AS event_date
    FROM delivered JOIN steps ON event_name = step GROUP BY step, user_id
)
SELECT step, event_date, count(*) AS new_users,
       sum(count(*)) OVER (PARTITION BY step ORDER BY event_date)::BIGINT AS total_users
FROM arrivals
GROUP BY step, event_date
