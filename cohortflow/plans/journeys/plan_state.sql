SELECT event_id, user_id, event_name, event_ts_utc, plan_type,
       last_value(MAP {'signup': 'free', 'start_trial': 'basic', 'subscribe': 'pro'}[event_name]
                  IGNORE NULLS) OVER timeline AS derived_plan,
       plan_type IS NOT DISTINCT FROM derived_plan AS plan_matches
FROM staged
WINDOW timeline AS (PARTITION BY user_id ORDER BY event_ts_utc, event_id)
