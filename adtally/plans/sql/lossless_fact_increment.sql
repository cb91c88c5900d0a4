-- Every timed impression of a campaign that either table knows, with the run that can load it.
WITH owners AS (
    SELECT id AS campaign_id, advertiser_id, true AS original FROM campaign
    UNION ALL
    SELECT campaign_id, advertiser_id, false
    FROM campaign_updates
    WHERE campaign_id NOT IN (SELECT id FROM campaign)
    QUALIFY row_number() OVER (
        PARTITION BY campaign_id ORDER BY updated_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT id AS impression_id, advertiser_id, campaign_id,
       date_trunc('second', created_at) AS "timestamp",
       if(original AND arrived_at < TIMESTAMP '2025-01-15 12:00:00', 1, 2) AS load_run
FROM ad_impressions JOIN owners USING (campaign_id)
WHERE created_at IS NOT NULL
