-- Distinct advertisers by their first month and the months since.
WITH activity AS (
    SELECT c.advertiser_id, e.created_at AS t,
           date_trunc('month', min(e.created_at) OVER (PARTITION BY c.advertiser_id)) AS cohort
    FROM ad_impressions e JOIN campaign c ON c.id = e.campaign_id
    WHERE e.created_at IS NOT NULL AND c.advertiser_id IS NOT NULL
), cohorts AS (
    SELECT cohort, count(DISTINCT advertiser_id) AS cohort_size FROM activity GROUP BY 1
)
SELECT (year(cohort) * 100 + month(cohort))::INT AS cohort_month,
       ((year(t) - year(cohort)) * 12 + month(t) - month(cohort))::INT AS months_since,
       count(DISTINCT advertiser_id) AS active_advertisers, cohort_size,
       active_advertisers / cohort_size * 100 AS retention_pct
FROM activity JOIN cohorts USING (cohort)
GROUP BY 1, 2, cohort_size
