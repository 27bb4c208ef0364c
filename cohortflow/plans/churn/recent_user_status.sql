SELECT * FROM flags
ORDER BY last_active_date DESC, user_id LIMIT 20
