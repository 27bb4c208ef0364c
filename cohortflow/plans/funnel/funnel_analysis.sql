SELECT users[1] AS landing_users, users[2] AS signup_users, users[3] AS verify_users,
       users[4] AS trial_users, users[5] AS subscribed_users,
       rates[1] AS landing_to_signup_pct, rates[2] AS signup_to_verify_pct,
       rates[3] AS activation_rate_pct, rates[4] AS trial_to_subscribe_pct,
       dropped[1] AS dropped_after_landing, dropped[2] AS dropped_after_signup,
       dropped[3] AS dropped_after_verify, dropped[4] AS dropped_after_trial,
       hours[1] AS med_land_to_signup_hrs, hours[2] AS med_signup_to_verify_hrs,
       hours[3] AS med_verify_to_trial_hrs, hours[4] AS med_trial_to_subscribe_hrs,
       (SELECT count(*) FROM signups
        ANTI JOIN (FROM firsts WHERE event_name = 'feature_use') USING (user_id))
           AS users_with_no_early_engagement
FROM step_lists
