-- Facts on either side of the archive's boundary, per campaign and month.
SELECT kind, campaign_id, (year(e.created_at) * 100 + month(e.created_at))::INT AS month,
       count(*) FILTER (e.created_at >= TIMESTAMP '2025-01-15') AS live_facts,
       count(*) FILTER (e.created_at < TIMESTAMP '2025-01-15') AS archived_facts,
       count(*) AS daily_total,
       sum(if(kind = 'impression', bid, 0))::DECIMAL(20, 2) AS cost
FROM (SELECT 'impression' AS kind, * FROM ad_impressions UNION ALL SELECT 'click', * FROM ad_clicks) e
JOIN campaign c ON c.id = campaign_id
WHERE e.created_at IS NOT NULL
GROUP BY ALL
