-- The clicks of the first run, and those more than a second after its last stored time.
WITH facts AS (
    SELECT c.advertiser_id, e.campaign_id, date_trunc('second', e.created_at) AS "timestamp",
           e.created_at, e.arrived_at < TIMESTAMP '2025-01-15 12:00:00' AS early
    FROM ad_clicks e JOIN campaign c ON c.id = e.campaign_id
    WHERE e.created_at IS NOT NULL
)
SELECT advertiser_id, campaign_id, "timestamp"
FROM facts
WHERE early OR coalesce(
    created_at > (SELECT max("timestamp") + INTERVAL 1 SECOND FROM facts WHERE early), true)
