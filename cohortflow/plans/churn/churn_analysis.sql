SELECT * FROM cohort_churn
ORDER BY signup_month DESC LIMIT 12
