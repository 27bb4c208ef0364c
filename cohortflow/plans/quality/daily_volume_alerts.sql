WITH calendar AS (
    SELECT unnest(generate_series(
        min(event_ts_utc)::DATE, max(event_ts_utc)::DATE, INTERVAL 1 DAY))::DATE AS event_date
    FROM staged
),
volumes AS (
    SELECT event_date, event_name, count(event_id) AS event_count
    FROM (SELECT event_date, unnest((SELECT list(event_name) FROM known)) AS event_name
          FROM calendar)
    LEFT JOIN (SELECT *, event_ts_utc::DATE AS event_date FROM staged)
        USING (event_date, event_name)
    GROUP BY ALL
)
SELECT v.*, CASE WHEN count(w.event_count) = 4 THEN median(w.event_count) END AS baseline,
       CASE WHEN v.event_count < baseline / 2 THEN 'low'
            WHEN v.event_count > baseline * 2 THEN 'high' ELSE 'none' END AS alert
FROM volumes v
LEFT JOIN volumes w ON w.event_name = v.event_name
 AND v.event_date - w.event_date IN (7, 14, 21, 28)
GROUP BY v.event_date, v.event_name, v.event_count
