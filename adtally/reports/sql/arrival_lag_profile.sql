-- The smallest lags that have enough of their day's events at or below them.
WITH lags AS (
    SELECT kind, arrived_at::DATE AS arrival_day, created_at::DATE < arrived_at::DATE AS late,
           epoch_us(arrived_at) - epoch_us(created_at) AS lag_us
    FROM (SELECT 'impression' AS kind, * FROM ad_impressions
          UNION ALL SELECT 'click', * FROM ad_clicks)
    WHERE created_at IS NOT NULL AND arrived_at IS NOT NULL
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY kind, arrival_day ORDER BY lag_us) AS reached,
           count(*) OVER (PARTITION BY kind, arrival_day) AS n
    FROM lags
)
SELECT kind, arrival_day, count(*) AS events, count(*) FILTER (late) AS late_events,
       min(lag_us) FILTER (reached * 100 >= n * 50) AS p50_lag_us,
       min(lag_us) FILTER (reached * 100 >= n * 95) AS p95_lag_us,
       min(lag_us) FILTER (reached * 100 >= n * 99) AS p99_lag_us,
       max(lag_us) AS max_lag_us
FROM ranked
GROUP BY ALL
