-- Each impression is covered by what is left of the budget after the earlier ones.
WITH charges AS (
    SELECT c.advertiser_id, e.campaign_id, e.created_at AS t, greatest(c.bid, 0) AS price,
           greatest(c.budget, 0) - price * (row_number() OVER timeline - 1) AS remaining
    FROM ad_impressions e JOIN campaign c ON c.id = e.campaign_id
    WHERE e.created_at IS NOT NULL
    WINDOW timeline AS (PARTITION BY e.campaign_id ORDER BY e.created_at)
)
SELECT advertiser_id, (year(t) * 100 + month(t))::INT AS month, a.name AS advertiser,
       count(DISTINCT campaign_id) AS campaigns, count(*) AS impressions,
       sum(price)::DOUBLE AS cost,
       sum(least(price, greatest(remaining, 0)))::DOUBLE AS covered,
       sum(price - least(price, greatest(remaining, 0)))::DOUBLE AS over_budget
FROM charges JOIN advertiser a ON a.id = advertiser_id
GROUP BY 1, 2, 3
