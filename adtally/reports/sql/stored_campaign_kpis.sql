-- Click cost and budget use of each campaign that has facts of either kind.
WITH totals AS (
    SELECT id AS campaign_id, bid, budget AS booked,
           (SELECT count(created_at) FROM ad_impressions WHERE campaign_id = c.id) AS shown,
           (SELECT count(created_at) FROM ad_clicks WHERE campaign_id = c.id) AS clicked
    FROM campaign c
)
SELECT campaign_id, (clicked * bid)::DOUBLE / nullif(clicked, 0) AS cost_per_click,
       (nullif(shown, 0) * bid)::DOUBLE / nullif(booked, 0)::DOUBLE * 100 AS budget_used_pct,
       (nullif(shown, 0) * bid)::DOUBLE AS cost, if(shown > 0, booked, NULL)::DOUBLE AS budget
FROM totals
WHERE shown + clicked > 0
