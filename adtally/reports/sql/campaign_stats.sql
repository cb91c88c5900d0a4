-- Distinct events of each campaign that has an advertiser.
SELECT *, if(impressions > 0, clicks / impressions * 100, 0) AS ctr
FROM (
    SELECT c.id, c.name, a.name AS advertiser,
           (SELECT count(DISTINCT id) FROM ad_impressions WHERE campaign_id = c.id) AS impressions,
           (SELECT count(DISTINCT id) FROM ad_clicks WHERE campaign_id = c.id) AS clicks
    FROM campaign c JOIN advertiser a ON a.id = c.advertiser_id
)
ORDER BY id
