-- The number of rows that break each rule.
SELECT 'advertiser' AS table_name, 'null_id' AS rule, count(*) - count(id) AS violations
FROM advertiser
UNION ALL SELECT 'advertiser', 'duplicate_id', count(id) - count(DISTINCT id) FROM advertiser
UNION ALL SELECT 'advertiser', 'null_name', count(*) - count(name) FROM advertiser
UNION ALL SELECT 'advertiser', 'long_name', count(*) FROM advertiser WHERE length(name) > 255
UNION ALL SELECT 'campaign', 'null_id', count(*) - count(id) FROM campaign
UNION ALL SELECT 'campaign', 'duplicate_id', count(id) - count(DISTINCT id) FROM campaign
UNION ALL SELECT 'campaign', 'null_name', count(*) - count(name) FROM campaign
UNION ALL SELECT 'campaign', 'long_name', count(*) FROM campaign WHERE length(name) > 255
UNION ALL SELECT 'campaign', 'null_bid', count(*) - count(bid) FROM campaign
UNION ALL SELECT 'campaign', 'null_budget', count(*) - count(budget) FROM campaign
UNION ALL SELECT 'campaign', 'unknown_advertiser', count(advertiser_id)
          FROM campaign c ANTI JOIN advertiser a ON a.id = c.advertiser_id
UNION ALL SELECT 'ad_impressions', 'null_id', count(*) - count(id) FROM ad_impressions
UNION ALL SELECT 'ad_impressions', 'duplicate_id', count(id) - count(DISTINCT id)
          FROM ad_impressions
UNION ALL SELECT 'ad_impressions', 'unknown_campaign', count(campaign_id)
          FROM ad_impressions e ANTI JOIN campaign c ON c.id = e.campaign_id
UNION ALL SELECT 'ad_clicks', 'null_id', count(*) - count(id) FROM ad_clicks
UNION ALL SELECT 'ad_clicks', 'duplicate_id', count(id) - count(DISTINCT id) FROM ad_clicks
UNION ALL SELECT 'ad_clicks', 'unknown_campaign', count(campaign_id)
          FROM ad_clicks e ANTI JOIN campaign c ON c.id = e.campaign_id
