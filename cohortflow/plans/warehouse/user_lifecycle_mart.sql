WITH users AS (
    SELECT user_id, count(*) AS event_count, arg_max(step, step_index) AS furthest_step
    FROM staged LEFT JOIN steps ON event_name = step GROUP BY user_id
),
streaks AS (
    SELECT user_id, count(*) AS days
    FROM (SELECT user_id, activity_date - row_number() OVER (
              PARTITION BY user_id ORDER BY activity_date)::INTEGER AS streak FROM active_days)
    GROUP BY user_id, streak
),
habits AS (SELECT user_id, sum(days) AS total, max(days) AS longest FROM streaks GROUP BY user_id),
returns AS (
    SELECT user_id, signups.signup_date, count(*) FILTER (day_number = 1) > 0 AS active_d1,
           count(*) FILTER (day_number = 7) > 0 AS active_d7,
           count(*) FILTER (day_number = 30) > 0 AS active_d30
    FROM signups LEFT JOIN offsets USING (user_id) GROUP BY ALL
)
SELECT user_id, event_count, furthest_step, signup_date, coalesce(total, 0)::INTEGER AS active_days,
       last_active_date, coalesce(longest, 0)::INTEGER AS longest_streak,
       active_d1, active_d7, active_d30, is_churned
FROM users
LEFT JOIN habits USING (user_id) LEFT JOIN returns USING (user_id) LEFT JOIN flags USING (user_id)
