WITH stored AS (SELECT count(*) AS n FROM raw_events),
feed AS (
    SELECT count(*) AS n, n = (SELECT count(DISTINCT event_id) FROM complete_deliveries) AS ok
    FROM event_feed
)
SELECT 1 AS attempt, 'raw_events' AS source, n AS rows_offered, true AS accepted, n AS rows_stored
FROM stored
UNION ALL
SELECT 2, 'event_feed', n, ok, if(ok, n, (FROM stored)) FROM feed
