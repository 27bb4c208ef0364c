SELECT CASE WHEN device_type = 'web' THEN 'web'
            WHEN device_type IN ('android', 'ios') THEN 'mobile' ELSE 'other' END AS platform,
       count(DISTINCT user_id) FILTER (landing_time IS NOT NULL) AS landing_users,
       count(DISTINCT user_id) FILTER (subscribe_time IS NOT NULL) AS subscribed_users,
       pct(subscribed_users, landing_users) AS landing_to_subscribe_pct
FROM staged JOIN milestones USING (user_id)
GROUP BY platform
