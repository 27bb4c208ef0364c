WITH rebuilt AS (
    SELECT user_id, country, device_type,
           min(event_ts_utc) AS first_seen_at, max(event_ts_utc) AS last_seen_at
    FROM merged_staged GROUP BY ALL
)
SELECT user_id, country, device_type,
       CASE WHEN a.first_seen_at IS NULL THEN 'inserted'
            WHEN b.first_seen_at IS NULL THEN 'deleted' ELSE 'updated' END AS change_type,
       b.first_seen_at, b.last_seen_at
FROM user_combinations a FULL JOIN rebuilt b USING (user_id, country, device_type)
WHERE a.first_seen_at IS DISTINCT FROM b.first_seen_at
   OR a.last_seen_at IS DISTINCT FROM b.last_seen_at
