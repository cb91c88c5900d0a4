-- Gaps and islands over each campaign's impressions.
WITH gaps AS (
    SELECT campaign_id, created_at,
           epoch_us(created_at) - lag(epoch_us(created_at))
               OVER (PARTITION BY campaign_id ORDER BY created_at) AS gap
    FROM ad_impressions
    WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL
), runs AS (
    SELECT *, count(*) FILTER (gap > 1800000000)
                  OVER (PARTITION BY campaign_id ORDER BY created_at) AS run
    FROM gaps
)
SELECT campaign_id, min(created_at) AS started_at, max(created_at) AS ended_at,
       count(*) AS impressions, max(gap) FILTER (gap > 1800000000) AS pause_us
FROM runs
GROUP BY campaign_id, run
