-- The smallest bids that have enough of their day's impressions at or below them.
WITH ranked AS (
    SELECT e.created_at::DATE AS day, c.bid,
           count(*) OVER (PARTITION BY e.created_at::DATE ORDER BY c.bid) AS reached,
           count(*) OVER (PARTITION BY e.created_at::DATE) AS impressions
    FROM ad_impressions e JOIN campaign c ON c.id = e.campaign_id
    WHERE e.created_at IS NOT NULL
)
SELECT day, percentile, impressions, min(bid) AS bid
FROM ranked, (VALUES (25), (50), (75), (90), (99)) AS percentiles(percentile)
WHERE reached * 100 >= impressions * percentile
GROUP BY ALL
