WITH month_ends AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(activity_date)), max(activity_date), INTERVAL 1 MONTH)))
        AS as_of_date
    FROM active_days
),
seen AS (
    SELECT as_of_date, max(activity_date) AS last_active
    FROM month_ends JOIN active_days ON activity_date <= as_of_date GROUP BY as_of_date, user_id
)
SELECT as_of_date, count(*) AS total_users,
       count(*) FILTER (as_of_date - last_active >= 30) AS churned_users,
       pct(churned_users, total_users) AS churn_rate_pct
FROM seen
GROUP BY as_of_date
ORDER BY as_of_date
