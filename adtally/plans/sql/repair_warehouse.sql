-- Events per table and month: those that two refreshes let in, and all of them.
WITH events AS (
    SELECT kind, created_at, arrived_at < TIMESTAMP '2025-01-15 12:00:00' AS early,
           max(created_at) FILTER (early) OVER (PARTITION BY kind) AS newest
    FROM (SELECT 'impressions' AS kind, * FROM ad_impressions
          UNION ALL SELECT 'clicks', * FROM ad_clicks)
    WHERE created_at IS NOT NULL AND campaign_id IN (SELECT id FROM campaign)
), loads AS (
    SELECT 'fact_' || kind AS table_name, *,
           date_trunc('second', newest) + INTERVAL 1 SECOND AS cutoff
    FROM events
    UNION ALL
    SELECT 'daily_' || kind, *, newest::DATE + INTERVAL 1 DAY FROM events
)
SELECT table_name, (year(created_at) * 100 + month(created_at))::INT AS month,
       count(*) FILTER (early OR cutoff IS NULL OR created_at > cutoff) AS events_before,
       count(*) AS events_after
FROM loads
GROUP BY ALL
