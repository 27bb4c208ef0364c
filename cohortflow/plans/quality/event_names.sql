SELECT event_name FROM known SEMI JOIN normalized USING (event_name)
ORDER BY event_name
