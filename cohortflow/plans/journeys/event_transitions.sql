WITH moves AS (
    SELECT user_id, event_name AS from_event, lead(event_name) OVER timeline AS to_event,
           epoch_us(lead(event_ts_utc) OVER timeline) - epoch_us(event_ts_utc) AS micros
    FROM staged WINDOW timeline AS (PARTITION BY user_id ORDER BY event_ts_utc, event_id)
),
counted AS (
    SELECT from_event, to_event, count(*) AS transitions, count(DISTINCT user_id) AS users,
           sum(count(*)) OVER (PARTITION BY from_event) AS leaving,
           median(micros) / 1e6 AS median_seconds
    FROM moves WHERE to_event IS NOT NULL GROUP BY from_event, to_event
)
SELECT from_event, to_event, transitions, users, pct(transitions, leaving) AS share_pct,
       median_seconds
FROM counted
