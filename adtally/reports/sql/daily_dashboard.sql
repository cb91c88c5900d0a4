-- Impressions and clicks per known campaign and day.
WITH events AS (
    SELECT campaign_id, created_at AS t, 1 AS shown, 0 AS clicked
    FROM ad_impressions WHERE created_at IS NOT NULL
    UNION ALL
    SELECT campaign_id, created_at, 0, 1 FROM ad_clicks WHERE created_at IS NOT NULL
)
SELECT campaign_id, t::DATE AS day,
       sum(shown)::BIGINT AS impressions, sum(clicked)::BIGINT AS clicks
FROM events JOIN campaign ON campaign.id = campaign_id
GROUP BY ALL
