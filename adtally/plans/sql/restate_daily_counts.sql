-- Daily counts that are complete from the lookback on and those of the first run before it.
SELECT kind, campaign_id, created_at::DATE AS day, count(*) AS events
FROM (SELECT 'impression' AS kind, * FROM ad_impressions UNION ALL SELECT 'click', * FROM ad_clicks)
WHERE created_at IS NOT NULL AND campaign_id IN (SELECT id FROM campaign)
  AND (arrived_at < TIMESTAMP '2025-01-15 12:00:00' OR created_at >= TIMESTAMP '2025-01-07')
GROUP BY ALL
