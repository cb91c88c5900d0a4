-- Positive costs in descending order, with their running share.
WITH costs AS (
    SELECT e.campaign_id, sum(c.bid) AS amount
    FROM ad_impressions e JOIN campaign c ON c.id = e.campaign_id
    WHERE e.created_at IS NOT NULL AND c.bid > 0
    GROUP BY 1
)
SELECT campaign_id, row_number() OVER ranking AS position, amount::DOUBLE AS cost,
       amount / sum(amount) OVER () * 100 AS share_pct,
       sum(amount) OVER ranking / sum(amount) OVER () * 100 AS cumulative_pct
FROM costs
WINDOW ranking AS (ORDER BY amount DESC, campaign_id)
