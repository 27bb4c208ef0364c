SELECT signup_month, days_since_signup, count(*) AS signed_users,
       count(*) FILTER (subscribe_time <= signup_time + to_days(days_since_signup))
           AS subscribed_users,
       pct(subscribed_users, signed_users) AS subscribed_pct
FROM (SELECT user_id, signup_month, unnest(range(31))::INTEGER AS days_since_signup FROM signups)
JOIN milestones USING (user_id)
GROUP BY signup_month, days_since_signup
