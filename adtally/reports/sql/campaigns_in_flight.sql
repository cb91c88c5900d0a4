-- Each calendar day joined to every campaign whose flight contains it.
WITH delivery AS (
    SELECT DISTINCT campaign_id, created_at::DATE AS shown_on FROM ad_impressions
)
SELECT t::DATE AS day, count(c.id) AS campaigns, count(DISTINCT c.advertiser_id) AS advertisers,
       coalesce(sum(c.budget), 0)::DOUBLE AS budget,
       count(c.id) - count(d.campaign_id) AS idle_campaigns
FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 DAY) AS days(t)
LEFT JOIN campaign c
  ON t::DATE BETWEEN coalesce(c.start_date, '-infinity') AND coalesce(c.end_date, 'infinity')
LEFT JOIN delivery d ON d.campaign_id = c.id AND d.shown_on = t::DATE
GROUP BY 1
