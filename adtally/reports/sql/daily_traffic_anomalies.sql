-- Every delivery day is credited to the seven days after it.
WITH delivery AS (
    SELECT campaign_id, created_at::DATE AS day, count(*) AS n FROM ad_impressions GROUP BY ALL
), examined AS (
    SELECT campaign_id, day + ahead::INT AS day, sum(n) AS total
    FROM delivery, range(1, 8) AS following(ahead)
    GROUP BY 1, 2
    HAVING count(*) = 7 AND total >= 35
)
SELECT campaign_id, day, coalesce(n, 0) AS impressions, total / 7 AS baseline,
       CASE WHEN impressions * 7 > total * 3 THEN 'spike'
            WHEN impressions * 21 < total THEN 'drop' END AS anomaly
FROM examined
LEFT JOIN delivery USING (campaign_id, day)
JOIN campaign ON campaign.id = campaign_id
WHERE anomaly IS NOT NULL AND day <= DATE '2025-02-28' AND (end_date IS NULL OR day <= end_date)
