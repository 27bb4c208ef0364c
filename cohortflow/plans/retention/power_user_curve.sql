WITH months AS (
    SELECT date_trunc('month', activity_date)::DATE AS activity_month, count(*)::INTEGER AS days
    FROM active_days GROUP BY activity_month, user_id
),
placed AS (
    SELECT *, count(*) OVER (PARTITION BY activity_month) AS everyone,
           count(*) OVER (PARTITION BY activity_month ORDER BY days DESC) AS at_least
    FROM months
)
SELECT activity_month, days AS active_days, count(*) AS users, pct(users, everyone) AS share_pct,
       pct(at_least, everyone) AS at_least_pct
FROM placed
GROUP BY activity_month, days, everyone, at_least
