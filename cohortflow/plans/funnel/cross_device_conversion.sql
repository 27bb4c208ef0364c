WITH pairs AS (
    SELECT a.device_type AS landing_device, b.device_type AS subscribe_device, count(*) AS users,
           sum(count(*)) OVER (PARTITION BY a.device_type) AS landed,
           median(epoch_us(b.event_ts_utc) - epoch_us(a.event_ts_utc)) / 3.6e9 AS median_hours
    FROM firsts a JOIN firsts b USING (user_id)
    WHERE a.event_name = 'landing_page' AND b.event_name = 'subscribe'
    GROUP BY a.device_type, b.device_type
)
SELECT landing_device, subscribe_device, users, pct(users, landed) AS share_pct, median_hours
FROM pairs
