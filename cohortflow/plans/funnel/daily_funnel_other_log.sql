WITH shop_steps(step_index, step) AS (
    VALUES (1, 'view'), (2, 'click'), (3, 'signup'), (4, 'purchase')
),
made AS (
    SELECT DISTINCT ts::DATE AS event_date, user_id, step_index
    FROM events JOIN shop_steps ON lower(trim(event_type, ' ')) = step
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
counted AS (
    SELECT grid.*, count(a.user_id) AS users, count(b.user_id) AS continued,
           lag(count(a.user_id)) OVER (PARTITION BY grid.event_date ORDER BY grid.step_index)
               AS previous
    FROM (SELECT DISTINCT event_date, unnest([1, 2, 3, 4]) AS step_index FROM made) grid
    LEFT JOIN made a ON a.event_date = grid.event_date AND a.step_index = grid.step_index
    LEFT JOIN made b
      ON b.event_date = a.event_date AND b.user_id = a.user_id AND b.step_index = a.step_index + 1
    GROUP BY grid.event_date, grid.step_index
)
SELECT event_date, step_index, step, users, pct(users, previous) AS conversion_pct,
       CASE WHEN step_index < 4 THEN users - continued END AS dropped
FROM counted JOIN shop_steps USING (step_index)
