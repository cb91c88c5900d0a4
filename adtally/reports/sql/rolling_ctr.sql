-- Each campaign day joined to the events of the seven days that end with it.
WITH events AS (
    SELECT campaign_id, created_at AS t, 1 AS shown, 0 AS clicked
    FROM ad_impressions WHERE created_at IS NOT NULL
    UNION ALL
    SELECT campaign_id, created_at, 0, 1 FROM ad_clicks WHERE created_at IS NOT NULL
), days AS (
    SELECT DISTINCT campaign_id, t::DATE AS day
    FROM events JOIN campaign ON campaign.id = campaign_id
)
SELECT d.campaign_id, d.day,
       sum(shown)::BIGINT AS impressions_7d, sum(clicked)::BIGINT AS clicks_7d,
       clicks_7d / nullif(impressions_7d, 0) * 100 AS ctr_7d
FROM days d JOIN events e ON e.campaign_id = d.campaign_id AND d.day - e.t::DATE BETWEEN 0 AND 6
GROUP BY 1, 2
