SELECT dropped[1] AS dropped_after_landing, dropped[2] AS dropped_after_signup,
       dropped[3] AS dropped_after_verify, dropped[4] AS dropped_after_trial
FROM step_lists
