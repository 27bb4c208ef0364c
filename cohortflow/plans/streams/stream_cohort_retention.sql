WITH days AS (
    SELECT user_id, activity_date, true AS stored FROM active_days
    UNION
    SELECT user_id, event_ts_utc::DATE, false
    FROM delivered SEMI JOIN active_names USING (event_name)
)
SELECT signup_date, day_number, count(DISTINCT d.user_id) FILTER (stored) AS stored_users,
       count(DISTINCT d.user_id) AS current_users
FROM (SELECT user_id, signup_date, unnest([0, 1, 7, 30]) AS day_number FROM signups) s
LEFT JOIN days d ON d.user_id = s.user_id AND activity_date = signup_date + day_number
GROUP BY ALL
