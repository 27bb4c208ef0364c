SELECT step_index, step, users, dropped, pct(dropped, users) AS dropped_pct
FROM step_stats
WHERE step_index < 5
