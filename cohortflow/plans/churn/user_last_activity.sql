SELECT user_id, last_active_date FROM flags
