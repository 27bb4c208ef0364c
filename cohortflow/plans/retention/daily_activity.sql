SELECT * FROM active_days
