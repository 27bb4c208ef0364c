SELECT *, CASE WHEN event_id NOT IN (SELECT event_id FROM raw_events) THEN 'inserted'
               WHEN event_id IN (SELECT event_id FROM (FROM merged EXCEPT FROM raw_events))
                   THEN 'updated'
               ELSE 'unchanged'
          END AS change_type
FROM merged
