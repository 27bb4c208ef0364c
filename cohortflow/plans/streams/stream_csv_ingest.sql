SELECT file_name, count(*) FILTER (sound) AS loaded, count(*) FILTER (NOT sound) AS quarantined,
       min(event_timestamp) FILTER (sound) AS first_event_at,
       max(event_timestamp) FILTER (sound) AS last_event_at
FROM csv_records
GROUP BY file_name
