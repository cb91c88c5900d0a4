-- Every hour of the calendar with the events in it.
WITH events AS (
    SELECT campaign_id, created_at AS t, 1 AS shown, 0 AS clicked
    FROM ad_impressions WHERE created_at IS NOT NULL
    UNION ALL
    SELECT campaign_id, created_at, 0, 1 FROM ad_clicks WHERE created_at IS NOT NULL
)
SELECT h AS "timestamp", (isodow(h) - 1)::INT AS weekday,
       coalesce(sum(shown), 0)::BIGINT AS impressions, coalesce(sum(clicked), 0)::BIGINT AS clicks,
       count(DISTINCT campaign_id) AS campaigns
FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 HOUR) AS hours(h)
LEFT JOIN (events JOIN campaign ON campaign.id = campaign_id) ON date_trunc('hour', t) = h
GROUP BY h
