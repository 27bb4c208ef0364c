SELECT * REPLACE (nullif(plan_type, '') AS plan_type)
FROM raw_events
WHERE '' NOT IN (event_name, device_type, country)
