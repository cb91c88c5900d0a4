-- Each flight day joined to all of its campaign's delivery up to that day.
WITH delivery AS (
    SELECT campaign_id, created_at::DATE AS shown_on, count(*) AS n FROM ad_impressions GROUP BY ALL
)
SELECT c.id AS campaign_id, t::DATE AS day,
       coalesce(sum(n * bid) FILTER (shown_on = t), 0)::DOUBLE AS cost,
       coalesce(sum(n * bid), 0)::DOUBLE AS cost_to_date,
       (budget * (t::DATE - start_date + 1))::DOUBLE / (end_date - start_date + 1)
           AS planned_to_date,
       cost_to_date / nullif(planned_to_date, 0) * 100 AS pace_pct
FROM campaign c
JOIN generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 DAY) AS days(t)
  ON t::DATE BETWEEN start_date AND end_date
LEFT JOIN delivery d ON d.campaign_id = c.id AND shown_on <= t
GROUP BY c.id, t, budget, start_date, end_date
