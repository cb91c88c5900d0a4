-- Every impression priced by the latest of all versions that are not younger than it.
WITH versions AS (
    SELECT campaign_id, updated_at, change_id, bid, budget FROM campaign_updates
    UNION ALL
    SELECT id, updated_at, NULL, bid, budget FROM campaign
), priced AS (
    SELECT e.campaign_id, e.created_at::DATE AS day, coalesce(v.bid, c.bid) AS paid, c.bid
    FROM ad_impressions e
    JOIN campaign c ON c.id = e.campaign_id
    LEFT JOIN versions v ON v.campaign_id = e.campaign_id
                        AND coalesce(v.updated_at, '-infinity') <= e.created_at
    WHERE e.created_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY e.id ORDER BY v.updated_at DESC NULLS LAST, v.change_id DESC NULLS LAST) = 1
)
SELECT campaign_id, day, count(*) AS impressions, sum(paid)::DOUBLE AS cost,
       sum(bid)::DOUBLE AS cost_at_stored_bid
FROM priced
GROUP BY ALL
