WITH per_user AS (
    SELECT converted, is_churned,
           (SELECT count(DISTINCT event_ts_utc::DATE) FROM staged e
            WHERE e.user_id = s.user_id AND event_name = 'feature_use'
              AND event_ts_utc::DATE - s.signup_date BETWEEN 0 AND 6)::INTEGER AS feature_days,
           s.user_id IN (SELECT user_id FROM offsets WHERE day_number = 30) AS on_day_30
    FROM signups s LEFT JOIN flags USING (user_id)
),
counted AS (
    SELECT feature_days, count(*) AS users, count(*) FILTER (converted) AS conversions,
           count(*) FILTER (on_day_30) AS retained, count(is_churned) AS engaged,
           sum(is_churned) AS churned
    FROM per_user GROUP BY feature_days
)
SELECT feature_days, users, pct(conversions, users) AS converted_pct,
       pct(retained, users) AS d30_active_pct, pct(churned, engaged) AS churned_pct
FROM counted
