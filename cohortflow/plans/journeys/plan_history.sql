WITH marked AS (
    SELECT *, plan_type IS DISTINCT FROM lag(plan_type) OVER (
        PARTITION BY user_id ORDER BY event_ts_utc, event_id) AS changes
    FROM staged WHERE plan_type IS NOT NULL
),
numbered AS (
    SELECT *, sum(changes::INTEGER) OVER (
        PARTITION BY user_id ORDER BY event_ts_utc, event_id)::BIGINT AS version_number
    FROM marked
)
SELECT user_id, version_number, plan_type, min(event_ts_utc) AS valid_from,
       lead(min(event_ts_utc)) OVER (PARTITION BY user_id ORDER BY version_number) AS valid_to,
       count(*) AS event_count
FROM numbered
GROUP BY user_id, version_number, plan_type
