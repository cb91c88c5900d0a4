-- Counts of the clicks of the first run, and of those after its last stored day.
WITH events AS (
    SELECT campaign_id, created_at AS t, arrived_at < TIMESTAMP '2025-01-15 12:00:00' AS early
    FROM ad_clicks
    WHERE created_at IS NOT NULL AND campaign_id IN (SELECT id FROM campaign)
)
SELECT campaign_id, t::DATE AS created_at, count(*) AS count_of_clicks
FROM events
WHERE early OR coalesce(t > (SELECT max(t)::DATE + INTERVAL 1 DAY FROM events WHERE early), true)
GROUP BY 1, 2
