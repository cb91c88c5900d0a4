-- The nightly runs one after another, each over everything that has arrived by then.
WITH RECURSIVE arrivals AS (
    SELECT created_at, arrived_at::DATE AS arrival_day,
           dense_rank() OVER (ORDER BY arrived_at::DATE) AS run
    FROM ad_impressions
    WHERE created_at IS NOT NULL AND arrived_at IS NOT NULL
      AND campaign_id IN (SELECT id FROM campaign)
), runs AS (
    SELECT 1::BIGINT AS run, NULL::TIMESTAMP AS cutoff
    UNION ALL
    SELECT r.run + 1,
           coalesce(date_trunc('second', max(a.created_at) FILTER (
               r.cutoff IS NULL OR a.created_at > r.cutoff)) + INTERVAL 1 SECOND, r.cutoff)
    FROM runs r JOIN arrivals a ON a.run <= r.run
    GROUP BY r.run, r.cutoff
    HAVING max(a.run) = r.run
)
SELECT arrival_day, cutoff, count(*) AS arrived,
       count(*) FILTER (cutoff IS NULL OR created_at > cutoff) AS loaded, arrived - loaded AS lost
FROM arrivals JOIN runs USING (run)
GROUP BY 1, 2
