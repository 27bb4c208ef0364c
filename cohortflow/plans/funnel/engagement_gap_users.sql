SELECT user_id, signup_time,
       (SELECT max(event_ts_utc) FROM staged s WHERE s.user_id = m.user_id) AS last_seen_at,
       verify_time IS NOT NULL AS verified, trial_time IS NOT NULL AS started_trial
FROM milestones m ANTI JOIN (FROM firsts WHERE event_name = 'feature_use') USING (user_id)
WHERE signup_time IS NOT NULL
