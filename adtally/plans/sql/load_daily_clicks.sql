-- Clicks per known campaign and day.
SELECT e.campaign_id, e.created_at::DATE AS created_at, count(*) AS count_of_clicks
FROM ad_clicks e JOIN campaign c ON c.id = e.campaign_id
WHERE e.created_at IS NOT NULL
GROUP BY 1, 2
