SELECT user_id, CASE WHEN list_has_all(names, ['subscribe', 'cancel']) THEN 'subscriber_churn'
                     WHEN 'subscribe' IN names THEN 'subscriber_active'
                     WHEN 'start_trial' IN names THEN 'trial_only'
                     WHEN 'signup' IN names THEN 'signup_drop' ELSE 'bounce' END AS user_type
FROM (SELECT user_id, list(event_name) AS names FROM firsts GROUP BY user_id)
