WITH users AS (
    SELECT is_after, min(event_ts_utc) FILTER (event_name = 'signup') AS signup_time,
           min(event_ts_utc) FILTER (event_name = 'subscribe')
               <= signup_time + INTERVAL 720 HOUR AS converted
    FROM (SELECT false AS is_after, * FROM staged UNION ALL SELECT true, * FROM merged_staged)
    GROUP BY is_after, user_id
)
SELECT date_trunc('month', signup_time)::DATE AS signup_month,
       count(*) FILTER (NOT is_after) AS signed_before,
       count(*) FILTER (NOT is_after AND converted) AS converted_before,
       pct(converted_before, signed_before) AS pct_before,
       count(*) FILTER (is_after) AS signed_after,
       count(*) FILTER (is_after AND converted) AS converted_after,
       pct(converted_after, signed_after) AS pct_after,
       signed_before <> signed_after OR converted_before <> converted_after AS restated
FROM users
WHERE signup_time IS NOT NULL
GROUP BY signup_month
