-- The impressions at which the running cost is above the budget.
WITH running AS (
    SELECT e.campaign_id, e.id, e.created_at, c.budget,
           sum(c.bid) OVER (PARTITION BY e.campaign_id ORDER BY e.created_at, e.id) AS spent
    FROM ad_impressions e JOIN campaign c ON c.id = e.campaign_id
    WHERE e.created_at IS NOT NULL AND c.bid > 0
)
SELECT campaign_id, arg_min(id, spent) AS impression_id, min(created_at) AS exceeded_at,
       count(*) AS impressions_over, max(spent - budget)::DOUBLE AS overspend
FROM running
WHERE spent > budget
GROUP BY 1
