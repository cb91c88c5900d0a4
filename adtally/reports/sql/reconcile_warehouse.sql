-- Every impression with whether each of the two cutoff rules lets it in.
WITH events AS (
    SELECT campaign_id, created_at AS t, arrived_at < TIMESTAMP '2025-01-15 12:00:00' AS early
    FROM ad_impressions
    WHERE created_at IS NOT NULL AND campaign_id IN (SELECT id FROM campaign)
)
SELECT campaign_id, t::DATE AS day, count(*) AS source_count,
       count(*) FILTER (early OR newest IS NULL
                        OR t > date_trunc('second', newest) + INTERVAL 1 SECOND) AS fact_count,
       count(*) FILTER (early OR newest IS NULL
                        OR t > newest::DATE + INTERVAL 1 DAY) AS daily_count
FROM events, (SELECT max(t) AS newest FROM events WHERE early)
GROUP BY 1, 2
HAVING fact_count <> source_count OR daily_count <> source_count
