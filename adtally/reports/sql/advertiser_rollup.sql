-- Events of the campaigns with an advertiser, rolled up.
WITH events AS (
    SELECT campaign_id, created_at AS t, 1 AS shown, 0 AS clicked
    FROM ad_impressions WHERE created_at IS NOT NULL
    UNION ALL
    SELECT campaign_id, created_at, 0, 1 FROM ad_clicks WHERE created_at IS NOT NULL
)
SELECT CASE grouping(c.advertiser_id, c.id)
           WHEN 0 THEN 'campaign' WHEN 1 THEN 'advertiser' ELSE 'total' END AS level,
       c.advertiser_id, c.id AS campaign_id,
       coalesce(sum(shown), 0)::BIGINT AS impressions, coalesce(sum(clicked), 0)::BIGINT AS clicks,
       coalesce(sum(shown * bid), 0)::DOUBLE AS cost,
       clicks / nullif(impressions, 0) * 100 AS ctr, cost / nullif(clicks, 0) AS effective_cpc
FROM campaign c LEFT JOIN events e ON e.campaign_id = c.id
WHERE c.advertiser_id IS NOT NULL
GROUP BY ROLLUP (c.advertiser_id, c.id)
