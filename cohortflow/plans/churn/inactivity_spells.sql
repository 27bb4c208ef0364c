SELECT a.user_id, a.activity_date AS last_active_date, a.activity_date + 30 AS churn_date,
       b.activity_date AS return_date, (b.activity_date - a.activity_date)::INTEGER AS days_away
FROM active_days a
ASOF LEFT JOIN active_days b ON a.user_id = b.user_id AND a.activity_date < b.activity_date
WHERE churn_date <= (SELECT max(activity_date) FROM active_days)
  AND (return_date IS NULL OR return_date > churn_date)
