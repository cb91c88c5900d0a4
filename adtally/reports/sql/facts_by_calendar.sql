-- Events within the calendar by year, month and weekday.
WITH events AS (
    SELECT campaign_id, created_at AS t, 1 AS shown, 0 AS clicked
    FROM ad_impressions WHERE created_at IS NOT NULL
    UNION ALL
    SELECT campaign_id, created_at, 0, 1 FROM ad_clicks WHERE created_at IS NOT NULL
)
SELECT year(t)::INT AS year, month(t)::INT AS month, (isodow(t) - 1)::INT AS weekday,
       sum(shown)::BIGINT AS impressions, sum(clicked)::BIGINT AS clicks,
       sum(shown * bid)::DOUBLE AS cost, clicks / nullif(impressions, 0) * 100 AS ctr
FROM events JOIN campaign ON campaign.id = campaign_id
WHERE t::DATE BETWEEN DATE '2020-01-01' AND DATE '2027-01-01'
GROUP BY 1, 2, 3
