SELECT * FROM staged
ORDER BY event_id LIMIT 5
