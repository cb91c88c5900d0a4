-- The two daily tables joined on campaign and day.
WITH shown AS (
    SELECT campaign_id, created_at::DATE AS day, count(*) AS n FROM ad_impressions GROUP BY ALL
), clicked AS (
    SELECT campaign_id, created_at::DATE AS day, count(*) AS n FROM ad_clicks GROUP BY ALL
)
SELECT campaign_id, day AS created_at, clicked.n AS count_of_clicks,
       shown.n AS count_of_impressions, clicked.n / shown.n * 100 AS ctr
FROM clicked JOIN shown USING (campaign_id, day)
WHERE campaign_id IN (SELECT id FROM campaign)
ORDER BY ctr DESC, campaign_id, created_at
