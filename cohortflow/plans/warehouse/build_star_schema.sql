SELECT * FROM user_combinations
