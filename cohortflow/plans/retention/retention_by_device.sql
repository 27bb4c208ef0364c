SELECT device_type, pct(d1, d0) AS d1_retention_pct, pct(d7, d0) AS d7_retention_pct,
       pct(d30, d0) AS d30_retention_pct
FROM (SELECT user_id, device_type, day_number FROM offsets JOIN user_combinations USING (user_id))
PIVOT (count(DISTINCT user_id) FOR day_number IN (0 AS d0, 1 AS d1, 7 AS d7, 30 AS d30))
ORDER BY device_type
