SELECT 'not_null' AS rule, column_name, violations
FROM (SELECT count(*) - count(COLUMNS(*)) FROM event_feed)
UNPIVOT (violations FOR column_name
         IN (event_id, user_id, event_name, event_timestamp, device_type, country))
UNION ALL
SELECT 'unique', 'event_id', count(event_id) - count(DISTINCT event_id) FROM event_feed
