-- The first load, plus the latest update of each campaign that it lacks.
SELECT id AS campaign_id, bid, budget FROM campaign
UNION ALL
SELECT campaign_id, bid, budget
FROM campaign_updates
WHERE campaign_id NOT IN (SELECT id FROM campaign)
QUALIFY row_number() OVER (
    PARTITION BY campaign_id ORDER BY updated_at DESC NULLS LAST, change_id DESC) = 1
