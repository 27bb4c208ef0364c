WITH newest_days AS (FROM cohort_retention ORDER BY signup_date DESC LIMIT 30),
counts (report, cohort_date, base_users, counted_users) AS (
    (SELECT 'conversion', signup_month, count(*), count(*) FILTER (converted)
     FROM signups GROUP BY signup_month ORDER BY signup_month DESC LIMIT 12)
    UNION ALL SELECT 'retention_d1', signup_date, d0_users, d1_retained FROM newest_days
    UNION ALL SELECT 'retention_d7', signup_date, d0_users, d7_retained FROM newest_days
    UNION ALL SELECT 'retention_d30', signup_date, d0_users, d30_retained FROM newest_days
    UNION ALL (SELECT 'churn', signup_month, total_users, churned_users
               FROM cohort_churn ORDER BY signup_month DESC LIMIT 12)
)
SELECT *, pct(counted_users, base_users) AS rate_pct FROM counts
