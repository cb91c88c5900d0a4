-- Rows per table and month after a first load and one increment.
WITH events AS (
    SELECT kind, campaign_id, created_at,
           coalesce(arrived_at < TIMESTAMP '2025-01-15 12:00:00', false) AS early
    FROM (SELECT 'impressions' AS kind, * FROM ad_impressions
          UNION ALL SELECT 'clicks', * FROM ad_clicks)
    WHERE created_at IS NOT NULL AND campaign_id IN (SELECT id FROM campaign)
), marked AS (
    SELECT *, max(created_at) FILTER (early) OVER (PARTITION BY kind) AS newest,
           (year(created_at) * 100 + month(created_at))::INT AS month
    FROM events
)
SELECT 'fact_' || kind AS table_name, month, count(*) AS row_count, count(*) AS events
FROM marked
WHERE early OR newest IS NULL OR created_at > date_trunc('second', newest) + INTERVAL 1 SECOND
GROUP BY ALL
UNION ALL
SELECT 'daily_' || kind, month, count(DISTINCT (campaign_id, created_at::DATE)), count(*)
FROM marked
WHERE early OR newest IS NULL OR created_at > newest::DATE + INTERVAL 1 DAY
GROUP BY ALL
UNION ALL
SELECT 'time_dimension', (year(t) * 100 + month(t))::INT, count(*), 0
FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 DAY) AS days(t)
GROUP BY 2
UNION ALL
SELECT 'campaign_dimension', 0, count(*), 0 FROM campaign HAVING count(*) > 0
