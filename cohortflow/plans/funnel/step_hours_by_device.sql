SELECT to_step, device_type, count(*) AS users,
       quantile_cont(micros, 0.25) / 3.6e9 AS p25_hours,
       quantile_cont(micros, 0.50) / 3.6e9 AS p50_hours,
       quantile_cont(micros, 0.75) / 3.6e9 AS p75_hours,
       quantile_cont(micros, 0.90) / 3.6e9 AS p90_hours
FROM durations
GROUP BY ALL
