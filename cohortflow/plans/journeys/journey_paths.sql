WITH journeys AS (
    SELECT string_agg(event_name, '>' ORDER BY event_ts_utc, event_id) AS journey,
           count(*) OVER () AS everyone
    FROM firsts GROUP BY user_id
)
SELECT journey, count(*) AS users, pct(users, everyone) AS share_pct,
       rank() OVER (ORDER BY count(*) DESC)::INTEGER AS journey_rank
FROM journeys
GROUP BY journey, everyone
