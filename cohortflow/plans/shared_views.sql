-- Views that every SQL definition may use. They are written for plainness, not for speed.
WITH known AS (
    SELECT unnest(names) AS event_name, generate_subscripts(names, 1) AS place
    FROM (SELECT ['landing_page', 'signup', 'verify_email', 'login', 'start_trial',
                  'feature_use', 'subscribe', 'cancel'] AS names)
),
active_names AS (
    SELECT unnest(['login', 'feature_use', 'start_trial', 'subscribe']) AS event_name
),
steps(step_index, step, next_step) AS (
    VALUES (1, 'landing_page', 'signup'), (2, 'signup', 'verify_email'),
           (3, 'verify_email', 'start_trial'), (4, 'start_trial', 'subscribe'),
           (5, 'subscribe', NULL)
),
normalized AS (
    SELECT event_id, user_id, lower(trim(event_name, ' ')) AS event_name,
           event_timestamp AS event_ts_utc, lower(trim(device_type, ' ')) AS device_type,
           upper(trim(country, ' ')) AS country, nullif(trim(plan_type, ' '), '') AS plan_type
    FROM raw_events
),
staged AS (FROM normalized SEMI JOIN known USING (event_name)),
activity AS (FROM normalized SEMI JOIN active_names USING (event_name)),
active_days AS (SELECT DISTINCT user_id, event_ts_utc::DATE AS activity_date FROM activity),
firsts AS (
    FROM staged
    QUALIFY row_number() OVER (PARTITION BY user_id, event_name ORDER BY event_ts_utc, event_id) = 1
),
milestones AS (
    SELECT user_id, times['landing_page'] AS landing_time, times['signup'] AS signup_time,
           times['verify_email'] AS verify_time, times['start_trial'] AS trial_time,
           times['subscribe'] AS subscribe_time
    FROM (SELECT user_id, map_from_entries(list((event_name, event_ts_utc))) AS times
          FROM firsts GROUP BY user_id)
),
durations AS (
    SELECT user_id, next_step AS to_step, b.device_type,
           epoch_us(b.event_ts_utc) - epoch_us(a.event_ts_utc) AS micros
    FROM firsts a JOIN firsts b USING (user_id)
    JOIN steps ON a.event_name = step AND b.event_name = next_step
),
step_stats AS (
    SELECT *, sign(middle) * (((2 * abs(middle))::BIGINT + 36000000) // 72000000) / 100.0 AS hours
    FROM (
        SELECT step_index, step, count(a.user_id) AS users,
               count(a.user_id) - count(b.user_id) AS dropped,
               (SELECT count(*) FROM firsts WHERE event_name = next_step) AS next_users,
               median(epoch_us(b.event_ts_utc) - epoch_us(a.event_ts_utc)) AS middle
        FROM steps
        LEFT JOIN firsts a ON a.event_name = step
        LEFT JOIN firsts b ON b.event_name = next_step AND b.user_id = a.user_id
        GROUP BY step_index, step, next_step
    )
),
step_lists AS (
    SELECT list(users ORDER BY step_index) AS users,
           list(pct(next_users, users) ORDER BY step_index) AS rates,
           CASE WHEN (SELECT count(*) FROM firsts) > 0
                THEN list(dropped ORDER BY step_index) END AS dropped,
           list(hours ORDER BY step_index) AS hours
    FROM step_stats
),
user_combinations AS (
    SELECT user_id, country, device_type,
           min(event_ts_utc) AS first_seen_at, max(event_ts_utc) AS last_seen_at
    FROM staged GROUP BY ALL
),
signups AS (
    SELECT user_id, event_ts_utc AS signup_time, event_ts_utc::DATE AS signup_date,
           date_trunc('month', event_ts_utc)::DATE AS signup_month,
           EXISTS (FROM staged s WHERE s.user_id = f.user_id AND s.event_name = 'subscribe'
                   AND s.event_ts_utc <= f.event_ts_utc + INTERVAL 720 HOUR) AS converted
    FROM firsts f WHERE event_name = 'signup'
),
offsets AS (
    SELECT user_id, signup_date, activity_date, (activity_date - signup_date)::INTEGER AS day_number
    FROM signups JOIN active_days USING (user_id)
),
cohort_retention AS (
    SELECT *, pct(d1_retained, d0_users) AS d1_retention_pct,
           pct(d7_retained, d0_users) AS d7_retention_pct,
           pct(d30_retained, d0_users) AS d30_retention_pct
    FROM (SELECT user_id, signup_date, day_number FROM offsets)
    PIVOT (count(DISTINCT user_id) FOR day_number
           IN (0 AS d0_users, 1 AS d1_retained, 7 AS d7_retained, 30 AS d30_retained))
),
flags AS (
    SELECT user_id, max(activity_date) AS last_active_date,
           (max(activity_date) <= DATE '2024-10-31')::INTEGER AS is_churned
    FROM active_days GROUP BY user_id
),
cohort_churn AS (
    SELECT signup_month, count(*) AS total_users, sum(is_churned)::BIGINT AS churned_users,
           pct(churned_users, total_users) AS churn_rate_pct
    FROM signups JOIN flags USING (user_id) GROUP BY signup_month
),
complete_deliveries AS (
    FROM event_feed WHERE COLUMNS(* EXCLUDE (plan_type)) IS NOT NULL
),
merged AS (
    FROM raw_events ANTI JOIN complete_deliveries USING (event_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (delivery_id, received_at) FROM complete_deliveries
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY received_at DESC, delivery_id DESC) = 1
),
merged_staged AS (
    FROM (SELECT event_id, user_id, lower(trim(event_name, ' ')) AS event_name,
                 event_timestamp AS event_ts_utc, lower(trim(device_type, ' ')) AS device_type,
                 upper(trim(country, ' ')) AS country, nullif(trim(plan_type, ' '), '') AS plan_type
          FROM merged)
    SEMI JOIN known USING (event_name)
),
delivered AS (
    FROM (SELECT received_at, event_id, user_id, lower(trim(event_name, ' ')) AS event_name,
                 event_timestamp AS event_ts_utc
          FROM event_feed WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL)
    SEMI JOIN known USING (event_name)
),
timely AS (
    FROM delivered WHERE received_at BETWEEN event_ts_utc AND event_ts_utc + INTERVAL 24 HOUR
),
csv_fields AS (
    SELECT file_name, line_no,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){7}') AS has_seven,
           [nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
            FOR x IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM event_csv_lines WHERE line_no <> 1 AND line_text <> ''
),
csv_records AS (
    SELECT file_name, line_no,
           try_cast(regexp_extract(f[1], '^[+-]?\d+$') AS BIGINT) AS event_id,
           try_cast(regexp_extract(f[2], '^[+-]?\d+$') AS BIGINT) AS user_id,
           f[3] AS event_name,
           CASE WHEN f[4] NOT LIKE '0000%' THEN try_cast(regexp_extract(
               f[4], '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?$') AS TIMESTAMP)
           END AS event_timestamp,
           f[5] AS device_type, f[6] AS country, f[7] AS plan_type,
           NOT has_seven OR (f[1] IS NULL) <> (event_id IS NULL)
               OR (f[2] IS NULL) <> (user_id IS NULL)
               OR (f[4] IS NULL) <> (event_timestamp IS NULL) AS malformed,
           NOT malformed AND list_count(f[1:6]) = 6 AS sound
    FROM csv_fields
),
csv_checked AS (
    SELECT *, NOT sound OR count(*) FILTER (sound) OVER (PARTITION BY event_id) > 1 AS bad
    FROM csv_records
)
