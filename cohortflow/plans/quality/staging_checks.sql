SELECT event_name, count(*) AS event_count, count(DISTINCT user_id) AS users,
       (SELECT count(*) FROM staged) AS staged_rows,
       (SELECT count(DISTINCT user_id) FROM staged) AS staged_users,
       (SELECT count(*) FROM normalized ANTI JOIN known USING (event_name)) AS dropped_rows
FROM staged
GROUP BY event_name
ORDER BY event_name
