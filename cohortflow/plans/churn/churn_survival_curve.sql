WITH lives AS (
    SELECT first(device_type ORDER BY event_ts_utc, event_id) AS device_type,
           (max(event_ts_utc)::DATE - min(event_ts_utc)::DATE)::INTEGER AS lifetime_days,
           max(event_ts_utc)::DATE + 30 <= (SELECT max(activity_date) FROM active_days) AS gone
    FROM activity GROUP BY user_id
),
counted AS (
    SELECT device_type, lifetime_days,
           sum(count(*)) OVER (PARTITION BY device_type ORDER BY lifetime_days DESC)::BIGINT
               AS at_risk,
           count(*) FILTER (gone) AS churned, count(*) FILTER (NOT gone) AS censored
    FROM lives GROUP BY device_type, lifetime_days
)
SELECT *, product(1 - churned / at_risk) OVER (
    PARTITION BY device_type ORDER BY lifetime_days) AS survival
FROM counted
