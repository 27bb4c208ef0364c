WITH entries AS (
    SELECT user_id, country AS c, device_type AS d, strftime(event_ts_utc, '%Y-%m') AS m FROM staged
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts_utc, event_id) = 1
)
SELECT grouping(c, d, m)::INTEGER AS rollup_level, coalesce(c, '*') AS country,
       coalesce(d, '*') AS device_type, coalesce(m, '*') AS first_month,
       count(landing_time) AS landing_users, count(signup_time) AS signup_users,
       count(verify_time) AS verify_users, count(trial_time) AS trial_users,
       count(subscribe_time) AS subscribed_users,
       pct(subscribed_users, landing_users) AS landing_to_subscribe_pct
FROM entries JOIN milestones USING (user_id)
GROUP BY CUBE (c, d, m)
HAVING count(*) > 0
