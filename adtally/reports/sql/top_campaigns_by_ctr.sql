-- The ten best rates of each month among campaigns with at least 100 impressions.
WITH events AS (
    SELECT campaign_id, created_at AS t, 1 AS shown, 0 AS clicked
    FROM ad_impressions WHERE created_at IS NOT NULL
    UNION ALL
    SELECT campaign_id, created_at, 0, 1 FROM ad_clicks WHERE created_at IS NOT NULL
), months AS (
    SELECT (year(t) * 100 + month(t))::INT AS month, campaign_id,
           sum(shown)::BIGINT AS impressions, sum(clicked)::BIGINT AS clicks
    FROM events JOIN campaign ON campaign.id = campaign_id
    GROUP BY ALL
    HAVING impressions >= 100
)
SELECT month, (row_number() OVER ranking)::INT AS position, campaign_id, impressions, clicks,
       clicks / impressions * 100 AS ctr
FROM months
WINDOW ranking AS (
    PARTITION BY month ORDER BY clicks / impressions DESC, impressions DESC, campaign_id)
QUALIFY position <= 10
