SELECT signup_month, count(*) AS signed_users, count(*) FILTER (converted) AS subscribed_within_30d,
       pct(subscribed_within_30d, signed_users) AS pct_subscribed_within_30d
FROM signups
GROUP BY signup_month
ORDER BY signup_month DESC LIMIT 12
