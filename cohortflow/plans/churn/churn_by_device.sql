SELECT device_type, count(*) AS total_users, count(*) FILTER (is_churned = 1) AS churned_users,
       pct(churned_users, total_users) AS churn_rate_pct
FROM user_combinations JOIN flags USING (user_id)
GROUP BY device_type
ORDER BY device_type
