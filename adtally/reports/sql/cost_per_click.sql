-- The summed price of each campaign's clicks over their number.
SELECT e.campaign_id, sum(c.bid)::DOUBLE / count(*) AS cost_per_click
FROM ad_clicks e JOIN campaign c ON c.id = e.campaign_id
WHERE e.created_at IS NOT NULL
GROUP BY 1
