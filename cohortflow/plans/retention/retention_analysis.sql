SELECT * FROM cohort_retention
ORDER BY signup_date DESC LIMIT 30
