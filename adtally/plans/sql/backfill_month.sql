-- Facts per campaign and month before and after December 2024 is reloaded.
SELECT campaign_id, (year(created_at) * 100 + month(created_at))::INT AS month,
       count(*) FILTER (arrived_at < TIMESTAMP '2025-01-01') AS rows_before,
       count(*) AS rows_after
FROM ad_impressions
WHERE created_at IS NOT NULL AND campaign_id IN (SELECT id FROM campaign)
  AND (arrived_at < TIMESTAMP '2025-01-01' OR strftime(created_at, '%Y%m') = '202412')
GROUP BY ALL
