-- Both counts taken directly for every click.
SELECT *
FROM (
    SELECT k.id AS click_id, k.campaign_id, k.created_at,
           (SELECT count(*) FROM ad_clicks e
            WHERE e.campaign_id = k.campaign_id AND e.created_at <= k.created_at
              AND e.created_at > k.created_at - INTERVAL 60 SECOND) AS recent_clicks,
           (SELECT count(*) FROM ad_impressions e
            WHERE e.campaign_id = k.campaign_id AND e.created_at <= k.created_at
              AND e.created_at > k.created_at - INTERVAL 180 SECOND) AS recent_impressions
    FROM ad_clicks k
)
WHERE recent_clicks >= 10 AND recent_clicks > recent_impressions
