SELECT user_id, signup_date FROM signups
