WITH changed AS (
    SELECT DISTINCT event_ts_utc::DATE AS event_date
    FROM ((FROM staged EXCEPT FROM merged_staged) UNION (FROM merged_staged EXCEPT FROM staged))
)
SELECT event_date,
       (SELECT count(*) FROM staged WHERE event_ts_utc::DATE = event_date) AS rows_before,
       (SELECT count(*) FROM merged_staged WHERE event_ts_utc::DATE = event_date) AS rows_after
FROM changed
