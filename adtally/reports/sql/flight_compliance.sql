-- Every impression sorted into one phase of its campaign's flight.
WITH phases AS (
    SELECT c.id AS campaign_id, c.bid,
           CASE WHEN e.id IS NULL THEN 'none'
                WHEN e.created_at IS NULL THEN 'untimed'
                WHEN e.created_at::DATE < c.start_date THEN 'before'
                WHEN e.created_at::DATE > c.end_date THEN 'after'
                ELSE 'in' END AS phase
    FROM campaign c LEFT JOIN ad_impressions e ON e.campaign_id = c.id
)
SELECT campaign_id,
       count(*) FILTER (phase = 'untimed') AS untimed,
       count(*) FILTER (phase = 'before') AS before_flight,
       count(*) FILTER (phase = 'in') AS in_flight,
       count(*) FILTER (phase = 'after') AS after_flight,
       sum(if(phase IN ('before', 'after'), bid, 0))::DOUBLE AS cost_outside
FROM phases
GROUP BY 1
