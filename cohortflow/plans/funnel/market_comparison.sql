WITH markets AS (
    SELECT country, count(*) AS n, count(subscribe_time) AS k, k / n AS p, 1.96::DOUBLE AS z
    FROM firsts JOIN milestones USING (user_id) WHERE event_name = 'landing_page' GROUP BY country
),
intervals AS (
    SELECT *, (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
           z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS margin,
           sum(k) OVER () / sum(n) OVER () AS overall
    FROM markets
)
SELECT country, n AS landing_users, k AS converted_users,
       if(k = 0, 0, centre - margin) AS rate_low, if(k = n, 1, centre + margin) AS rate_high,
       CASE WHEN rate_low > overall THEN 'better'
            WHEN rate_high < overall THEN 'worse' ELSE 'unclear' END AS verdict
FROM intervals
