-- Groups of events with one kind, campaign and time.
SELECT kind, campaign_id, created_at, count(*) AS copies, min(id) AS first_id, max(id) AS last_id
FROM (SELECT 'impression' AS kind, * FROM ad_impressions UNION ALL SELECT 'click', * FROM ad_clicks)
WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
HAVING copies > 1
