-- The summed price of each campaign's impressions against its budget.
SELECT e.campaign_id, sum(c.bid)::DOUBLE / nullif(c.budget, 0)::DOUBLE * 100 AS budget_used_pct,
       sum(c.bid)::DOUBLE AS cost, c.budget::DOUBLE AS budget
FROM ad_impressions e JOIN campaign c ON c.id = e.campaign_id
WHERE e.created_at IS NOT NULL
GROUP BY e.campaign_id, c.budget
