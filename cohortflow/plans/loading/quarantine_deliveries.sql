SELECT DISTINCT delivery_id, received_at, event_id,
       CASE WHEN event_id IS NULL THEN 'null_event_id'
            WHEN user_id IS NULL THEN 'null_user_id'
            WHEN event_name IS NULL THEN 'null_event_name'
            WHEN event_timestamp IS NULL THEN 'null_event_timestamp'
            WHEN device_type IS NULL THEN 'null_device_type'
            WHEN country IS NULL THEN 'null_country'
            WHEN lower(trim(event_name, ' ')) NOT IN (SELECT event_name FROM known)
                THEN 'unknown_event_name'
       END AS reason
FROM event_feed
WHERE reason IS NOT NULL
