WITH loaded AS (
    SELECT user_id, lower(trim(event_name, ' ')) AS name, event_timestamp AS t
    FROM csv_checked QUALIFY NOT bool_or(bad) OVER (PARTITION BY file_name)
),
users AS (
    SELECT min(t) FILTER (name = 'signup') AS signup,
           min(t) FILTER (name = 'verify_email') AS verify,
           min(t) FILTER (name = 'start_trial') AS trial,
           max(t) FILTER (name IN (FROM active_names)) AS last_active
    FROM loaded GROUP BY user_id
),
totals AS (
    SELECT count(trial) AS trials, count(verify) AS verified, count(last_active) AS engaged,
           count(*) FILTER (last_active < DATE '2024-11-01') AS churned,
           median(epoch_us(verify) - epoch_us(signup)) AS middle
    FROM users
)
SELECT (SELECT count(*) FROM loaded) AS rows_loaded, pct(trials, verified) AS activation_rate_pct,
       sign(middle) * (((2 * abs(middle))::BIGINT + 36000000) // 72000000) / 100.0
           AS verification_delay_hrs,
       pct(churned, engaged) AS churn_rate_pct
FROM totals
