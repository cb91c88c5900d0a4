-- Cost at the original and at the latest prices, where they differ.
WITH versions AS (
    SELECT campaign_id, updated_at, change_id, bid, budget FROM campaign_updates
    UNION ALL
    SELECT id, updated_at, NULL, bid, budget FROM campaign
), latest AS (
    SELECT *, (SELECT count(created_at) FROM ad_impressions e
               WHERE e.campaign_id = versions.campaign_id) AS impressions
    FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY campaign_id
        ORDER BY updated_at DESC NULLS LAST, change_id DESC NULLS LAST) = 1
)
SELECT campaign_id, impressions,
       (impressions * c.bid)::DOUBLE AS stored_cost, (impressions * v.bid)::DOUBLE AS current_cost,
       stored_cost / nullif(c.budget, 0)::DOUBLE * 100 AS stored_used_pct,
       current_cost / nullif(v.budget, 0)::DOUBLE * 100 AS current_used_pct
FROM latest v JOIN campaign c ON c.id = v.campaign_id
WHERE v.bid <> c.bid OR v.budget <> c.budget
