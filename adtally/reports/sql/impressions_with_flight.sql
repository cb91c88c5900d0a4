-- Impressions with their campaigns' terms.
SELECT c.advertiser_id, e.campaign_id, c.bid, c.budget, c.start_date, c.end_date, e.created_at
FROM ad_impressions e JOIN campaign c ON c.id = e.campaign_id
