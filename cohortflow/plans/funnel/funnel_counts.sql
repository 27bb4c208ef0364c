SELECT users[1] AS landing_users, users[2] AS signed_up_users, users[3] AS verified_users,
       users[4] AS trial_users, users[5] AS subscribed_users
FROM step_lists
