SELECT this.event_name, earlier.event_name AS prior_event, count(a.user_id) AS users,
       count(*) FILTER (b.event_ts_utc <= a.event_ts_utc) AS in_order,
       count(*) FILTER (b.event_ts_utc > a.event_ts_utc) AS out_of_order,
       count(a.user_id) FILTER (b.user_id IS NULL) AS prior_missing
FROM known this
JOIN known earlier ON earlier.place = this.place - 1
LEFT JOIN firsts a ON a.event_name = this.event_name
LEFT JOIN firsts b ON b.event_name = earlier.event_name AND b.user_id = a.user_id
GROUP BY ALL
