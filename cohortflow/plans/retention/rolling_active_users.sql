WITH calendar AS (
    SELECT unnest(generate_series(min(activity_date), max(activity_date), INTERVAL 1 DAY))::DATE
        AS day
    FROM active_days
)
SELECT day AS activity_date, count(user_id) FILTER (a.activity_date = day) AS dau,
       count(DISTINCT user_id) FILTER (a.activity_date > day - 7) AS wau,
       count(DISTINCT user_id) AS mau, pct(dau, mau) AS stickiness_pct
FROM calendar LEFT JOIN active_days a ON a.activity_date BETWEEN day - 29 AND day
GROUP BY day
ORDER BY day
