-- The first run's facts at the original prices and the second run's at the latest ones.
WITH versions AS (
    SELECT campaign_id, updated_at, change_id, bid, budget FROM campaign_updates
    UNION ALL
    SELECT id, updated_at, NULL, bid, budget FROM campaign
), latest AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY campaign_id
        ORDER BY updated_at DESC NULLS LAST, change_id DESC NULLS LAST) = 1
), first_run AS (
    SELECT e.campaign_id, c.bid, c.budget, e.created_at
    FROM ad_impressions e JOIN campaign c ON c.id = e.campaign_id
    WHERE e.created_at IS NOT NULL AND e.arrived_at < TIMESTAMP '2025-01-15 12:00:00'
), second_run AS (
    SELECT campaign_id, bid, budget, created_at
    FROM ad_impressions JOIN latest USING (campaign_id)
    WHERE created_at IS NOT NULL AND coalesce(created_at > (
        SELECT date_trunc('second', max(created_at)) + INTERVAL 1 SECOND FROM first_run), true)
)
SELECT campaign_id, bid, budget, count(*) AS impressions, sum(bid)::DOUBLE AS cost
FROM (FROM first_run UNION ALL FROM second_run)
GROUP BY ALL
