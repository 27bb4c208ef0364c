SELECT country, count(landing_time) AS landing_users, count(subscribe_time) AS subscribed_users,
       pct(subscribed_users, landing_users) AS landing_to_subscribe_pct
FROM user_combinations JOIN milestones USING (user_id)
GROUP BY country
ORDER BY landing_to_subscribe_pct DESC NULLS FIRST, country LIMIT 5
