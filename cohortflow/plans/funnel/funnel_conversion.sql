SELECT users[1] AS landing_users,
       users[2] AS signup_users, rates[1] AS landing_to_signup_pct,
       users[3] AS verify_users, rates[2] AS signup_to_verify_pct,
       users[4] AS trial_users, rates[3] AS activation_rate_pct,
       users[5] AS subscribed_users, rates[4] AS trial_to_subscribe_pct
FROM step_lists
