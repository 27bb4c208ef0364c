SELECT * REPLACE (nullif(event_name, '') AS event_name, nullif(device_type, '') AS device_type,
                  nullif(country, '') AS country, nullif(plan_type, '') AS plan_type)
FROM raw_events
