-- Each advertiser's events, cubed by weekday and hour.
WITH events AS (
    SELECT campaign_id, created_at AS t, 1 AS shown, 0 AS clicked
    FROM ad_impressions WHERE created_at IS NOT NULL
    UNION ALL
    SELECT campaign_id, created_at, 0, 1 FROM ad_clicks WHERE created_at IS NOT NULL
)
SELECT advertiser_id, coalesce(isodow(t) - 1, -1)::INT AS weekday,
       coalesce(hour(t), -1)::INT AS hour,
       sum(shown)::BIGINT AS impressions, sum(clicked)::BIGINT AS clicks,
       clicks / nullif(impressions, 0) * 100 AS ctr
FROM events JOIN campaign ON campaign.id = campaign_id
WHERE advertiser_id IS NOT NULL
GROUP BY advertiser_id, CUBE (isodow(t), hour(t))
