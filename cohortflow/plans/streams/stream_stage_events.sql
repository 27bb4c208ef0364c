SELECT event_id, user_id, known.event_name, event_timestamp AS event_ts_utc,
       lower(trim(device_type, ' ')) AS device_type, upper(trim(country, ' ')) AS country,
       nullif(trim(plan_type, ' '), '') AS plan_type
FROM complete_deliveries d JOIN known ON lower(trim(d.event_name, ' ')) = known.event_name
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, delivery_id) = 1
