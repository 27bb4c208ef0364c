SELECT rates[3] AS activation_rate_pct, hours[2] AS verification_delay_hrs FROM step_lists
