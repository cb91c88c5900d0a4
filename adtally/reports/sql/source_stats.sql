-- The size of each source table.
SELECT (SELECT count(*) FROM advertiser) AS advertisers,
       (SELECT count(*) FROM campaign) AS campaigns,
       impressions, clicks, clicks / nullif(impressions, 0) * 100 AS overall_ctr
FROM (SELECT count(*) AS impressions FROM ad_impressions),
     (SELECT count(*) AS clicks FROM ad_clicks)
