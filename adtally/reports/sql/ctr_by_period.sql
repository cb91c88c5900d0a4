-- Counts and rate per campaign at each grain.
WITH events AS (
    SELECT campaign_id, created_at AS t, 1 AS shown, 0 AS clicked
    FROM ad_impressions WHERE created_at IS NOT NULL
    UNION ALL
    SELECT campaign_id, created_at, 0, 1 FROM ad_clicks WHERE created_at IS NOT NULL
)
SELECT grain, campaign_id, date_trunc(grain, t)::DATE AS period_start,
       sum(shown)::BIGINT AS impressions, sum(clicked)::BIGINT AS clicks,
       clicks / nullif(impressions, 0) * 100 AS ctr
FROM events JOIN campaign ON campaign.id = campaign_id,
     (VALUES ('day'), ('week'), ('month'), ('year')) AS grains(grain)
GROUP BY 1, 2, 3
