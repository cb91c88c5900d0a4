-- Each campaign's bid and budget.
SELECT id AS campaign_id, bid, budget FROM campaign
