WITH delays AS (
    SELECT DISTINCT delivery_id, received_at::DATE AS received_date,
           epoch_us(received_at) - epoch_us(event_timestamp) AS micros
    FROM event_feed WHERE event_timestamp IS NOT NULL
),
days AS (
    SELECT received_date, count(*) AS deliveries, count(*) FILTER (micros < 0) AS early,
           count(*) FILTER (micros > 86400000000) AS late, early + late AS left_out,
           quantile_cont(micros, [0.5, 0.99]) AS spread
    FROM delays GROUP BY received_date
)
SELECT received_date, deliveries, early, late, pct(left_out, deliveries) AS left_out_pct,
       spread[1] / 1e6 AS p50_seconds, spread[2] / 1e6 AS p99_seconds
FROM days
