WITH members AS (SELECT user_id, date_trunc('week', signup_date)::DATE AS signup_week FROM signups),
horizon AS (
    SELECT max(day) FROM (SELECT signup_date AS day FROM signups
                          UNION SELECT activity_date FROM active_days)
),
grid AS (
    SELECT *, unnest(range(((FROM horizon) - signup_week) // 7 + 1))::INTEGER AS week_number
    FROM (SELECT signup_week, count(*) AS cohort_users FROM members GROUP BY signup_week)
),
active_weeks AS (
    SELECT DISTINCT user_id, signup_week, (activity_date - signup_week) // 7 AS week
    FROM members JOIN active_days USING (user_id) WHERE activity_date >= signup_week
)
SELECT signup_week, week_number, cohort_users,
       count(DISTINCT user_id) FILTER (week = week_number) AS active_users,
       count(DISTINCT user_id) FILTER (week >= week_number) AS remaining_users,
       pct(active_users, cohort_users) AS retention_pct
FROM grid LEFT JOIN active_weeks USING (signup_week)
GROUP BY signup_week, week_number, cohort_users
