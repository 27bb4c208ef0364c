SELECT users[2] AS signup_users, users[5] AS subscribed_users,
       pct(subscribed_users, signup_users) AS signup_to_subscribe_pct
FROM step_lists
