-- The impressions of the campaign with the smallest id.
SELECT id, created_at, count(*) OVER () AS impression_count
FROM ad_impressions
WHERE campaign_id = (SELECT min(id) FROM campaign)
