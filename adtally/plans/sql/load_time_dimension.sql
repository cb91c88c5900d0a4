-- Calendars of four steps, with the events in each period.
WITH steps AS (
    SELECT unnest(['day', 'month', 'quarter', 'year']) AS step
), calendars AS (
    SELECT step, t AS timestamp
    FROM steps, generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 DAY) d(t)
    WHERE date_trunc(step, t) = t
), events AS (
    SELECT step, date_trunc(step, created_at) AS timestamp, is_click
    FROM steps, (SELECT false AS is_click, * FROM ad_impressions UNION ALL SELECT true, * FROM ad_clicks)
    WHERE campaign_id IN (SELECT id FROM campaign)
)
SELECT step, timestamp, year(timestamp)::INT AS year, month(timestamp)::INT AS month,
       day(timestamp)::INT AS day, (isodow(timestamp) - 1)::INT AS weekday,
       count(*) FILTER (NOT is_click) AS impressions, count(*) FILTER (is_click) AS clicks
FROM calendars LEFT JOIN events USING (step, timestamp)
GROUP BY step, timestamp
