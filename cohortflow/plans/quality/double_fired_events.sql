SELECT min(event_id) AS kept_event_id, user_id, event_name, event_ts_utc, count(*) AS copies
FROM staged
GROUP BY ALL
HAVING count(*) > 1
