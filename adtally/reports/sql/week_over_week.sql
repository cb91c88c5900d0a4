-- Each advertiser's weeks joined to the week before.
WITH events AS (
    SELECT campaign_id, created_at AS t, 1 AS shown, 0 AS clicked
    FROM ad_impressions WHERE created_at IS NOT NULL
    UNION ALL
    SELECT campaign_id, created_at, 0, 1 FROM ad_clicks WHERE created_at IS NOT NULL
), weeks AS (
    SELECT advertiser_id, date_trunc('week', t)::DATE AS week_start,
           sum(shown)::BIGINT AS impressions, sum(clicked)::BIGINT AS clicks
    FROM events JOIN campaign ON campaign.id = campaign_id
    WHERE advertiser_id IS NOT NULL
    GROUP BY ALL
)
SELECT w.*,
       coalesce(p.impressions, 0) AS previous_impressions, coalesce(p.clicks, 0) AS previous_clicks,
       (w.impressions - p.impressions) / nullif(p.impressions, 0) * 100 AS impressions_change_pct,
       (w.clicks - p.clicks) / nullif(p.clicks, 0) * 100 AS clicks_change_pct
FROM weeks w
LEFT JOIN weeks p ON p.advertiser_id = w.advertiser_id AND p.week_start = w.week_start - 7
