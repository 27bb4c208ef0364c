SELECT user_id,
       date_sub('microsecond', landing_time, signup_time) / 3.6e9 AS hours_land_to_signup,
       date_sub('microsecond', signup_time, verify_time) / 3.6e9 AS hours_signup_to_verify,
       date_sub('microsecond', verify_time, trial_time) / 3.6e9 AS hours_verify_to_trial,
       date_sub('microsecond', trial_time, subscribe_time) / 3.6e9 AS hours_trial_to_subscribe
FROM milestones
