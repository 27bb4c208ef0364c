SELECT hours[1] AS med_land_to_signup_hrs, hours[2] AS med_signup_to_verify_hrs,
       hours[3] AS med_verify_to_trial_hrs, hours[4] AS med_trial_to_subscribe_hrs
FROM step_lists
