SELECT count(*) AS users_with_no_early_engagement
FROM signups ANTI JOIN (FROM firsts WHERE event_name = 'feature_use') USING (user_id)
