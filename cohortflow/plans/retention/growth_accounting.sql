WITH months AS (
    SELECT DISTINCT user_id, date_trunc('month', activity_date)::DATE AS month FROM active_days
),
calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS activity_month
    FROM months
),
states AS (
    SELECT activity_month, bool_or(month = activity_month) AS now,
           bool_or(month = activity_month - INTERVAL 1 MONTH) AS last_month,
           bool_or(month < activity_month) AS ever
    FROM calendar JOIN months ON month <= activity_month GROUP BY activity_month, user_id
)
SELECT activity_month, count(*) FILTER (now) AS active_users,
       count(*) FILTER (now AND NOT ever) AS new_users,
       count(*) FILTER (now AND last_month) AS retained_users,
       count(*) FILTER (now AND ever AND NOT last_month) AS returned_users,
       count(*) FILTER (last_month AND NOT now) AS lost_users
FROM states
GROUP BY activity_month
