-- Each campaign's latest prices, compared with those of its original row.
WITH versions AS (
    SELECT campaign_id, updated_at, change_id, bid, budget FROM campaign_updates
    UNION ALL
    SELECT id, updated_at, NULL, bid, budget FROM campaign
)
SELECT v.campaign_id, v.bid, v.budget,
       CASE WHEN c.id IS NULL THEN 'inserted'
            WHEN v.bid <> c.bid OR v.budget <> c.budget THEN 'updated'
            ELSE 'unchanged' END AS action
FROM versions v LEFT JOIN campaign c ON c.id = v.campaign_id
QUALIFY row_number() OVER (
    PARTITION BY v.campaign_id
    ORDER BY v.updated_at DESC NULLS LAST, v.change_id DESC NULLS LAST) = 1
