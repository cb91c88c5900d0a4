-- All overlapping pairs of an advertiser's flights; every flight also meets itself.
WITH flights AS (
    SELECT id, advertiser_id,
           coalesce(start_date, '-infinity') AS first_day,
           coalesce(end_date, 'infinity') AS last_day
    FROM campaign
    WHERE first_day <= last_day
)
SELECT a.id AS campaign_id, a.advertiser_id, count(*) - 1 AS overlapping
FROM flights a JOIN flights b
  ON a.advertiser_id = b.advertiser_id AND a.first_day <= b.last_day AND b.first_day <= a.last_day
GROUP BY 1, 2
