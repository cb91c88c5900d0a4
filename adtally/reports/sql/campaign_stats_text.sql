-- One fixed-width line per campaign, with the rate rounded half to even.
WITH stats AS (
    SELECT c.id, c.name, a.name AS advertiser,
           (SELECT count(*) FROM ad_impressions WHERE campaign_id = c.id) AS n,
           (SELECT count(*) FROM ad_clicks WHERE campaign_id = c.id) AS k
    FROM campaign c JOIN advertiser a ON a.id = c.advertiser_id
), rounded AS (
    SELECT *, k * 10000 // n AS below,
           CASE WHEN n = 0 THEN 0
                WHEN k * 10000 % n * 2 < n THEN below
                WHEN k * 10000 % n * 2 > n THEN below + 1
                ELSE below + below % 2 END AS hundredths
    FROM stats
)
SELECT id, printf('%-5d %s %s %-12d %-8d %d.%02d%%', id, rpad(name, 20, ' '),
                  rpad(advertiser, 15, ' '), n, k, hundredths // 100, hundredths % 100) AS line
FROM rounded
