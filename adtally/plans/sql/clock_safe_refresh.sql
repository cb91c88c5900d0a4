-- Whether each event is a stored fact and is counted, after each of three runs in turn.
WITH events AS (
    SELECT kind, campaign_id, created_at, created_at::DATE AS day,
           coalesce(arrived_at, 'infinity') AS arrived_at
    FROM (SELECT 'impression' AS kind, * FROM (FROM ad_impressions UNION ALL FROM drift_impressions)
          UNION ALL SELECT 'click', * FROM (FROM ad_clicks UNION ALL FROM drift_clicks))
    WHERE created_at IS NOT NULL AND campaign_id IN (SELECT id FROM campaign)
), due AS (
    SELECT *,
           arrived_at < '2025-01-15 12:00:00' AND created_at <= '2025-01-15 12:00:00' AS due_1,
           arrived_at < '2025-01-16 12:00:00' AND created_at <= '2025-01-16 12:00:00' AS due_2,
           created_at <= '2025-03-01 12:00:00' AS due_3
    FROM events
), second_run AS (
    SELECT *,
           due_1 OR due_2 AND coalesce(created_at > INTERVAL 1 SECOND
               + date_trunc('second', max(created_at) FILTER (due_1) OVER own), true) AS fact_2,
           if(count(*) FILTER (due_1) OVER own = 0
               OR day >= least(max(day) FILTER (due_1) OVER own, DATE '2025-01-08'),
               due_2, due_1) AS counted_2
    FROM due WINDOW own AS (PARTITION BY kind)
), third_run AS (
    SELECT *,
           fact_2 OR due_3 AND coalesce(created_at > INTERVAL 1 SECOND
               + date_trunc('second', max(created_at) FILTER (fact_2) OVER own), true) AS fact_3,
           if(count(*) FILTER (counted_2) OVER own = 0
               OR day >= least(max(day) FILTER (counted_2) OVER own, DATE '2025-02-21'),
               due_3, counted_2) AS counted_3
    FROM second_run WINDOW own AS (PARTITION BY kind)
)
SELECT kind, campaign_id, day, count(*) FILTER (fact_3) AS fact_count,
       count(*) FILTER (counted_3) AS daily_count, count(*) FILTER (NOT due_3) AS held
FROM third_run
WHERE fact_3 OR counted_3 OR NOT due_3
GROUP BY ALL
