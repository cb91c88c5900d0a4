-- The status of each uploaded line, with the typed values of the accepted ones.
WITH trimmed AS (
    SELECT line_id, name,
           nullif(trim(id, ' '), '') AS id_text,
           nullif(trim(bid, ' '), '') AS bid_text,
           nullif(trim(budget, ' '), '') AS budget_text,
           nullif(trim(start_date, ' '), '') AS start_text,
           nullif(trim(end_date, ' '), '') AS end_text,
           nullif(trim(advertiser_id, ' '), '') AS owner_text
    FROM campaign_uploads
), typed AS (
    SELECT *,
           try_cast(if(id_text SIMILAR TO '[0-9]{1,18}', id_text, NULL) AS BIGINT) AS id,
           try_cast(if(bid_text SIMILAR TO '-?[0-9]+(\.[0-9]+)?', bid_text, NULL)
                    AS DECIMAL(18, 2)) AS bid,
           try_cast(if(budget_text SIMILAR TO '-?[0-9]+(\.[0-9]+)?', budget_text, NULL)
                    AS DECIMAL(18, 2)) AS budget,
           try_cast(if(start_text SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND start_text >= '0001',
                       start_text, NULL) AS DATE) AS start_date,
           try_cast(if(end_text SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND end_text >= '0001',
                       end_text, NULL) AS DATE) AS end_date,
           try_cast(if(owner_text SIMILAR TO '[0-9]{1,18}', owner_text, NULL) AS BIGINT)
               AS advertiser_id
    FROM trimmed
), checked AS (
    SELECT t.*,
           CASE WHEN t.id IS NULL THEN 'bad_id'
                WHEN t.name IS NULL OR length(t.name) > 255 THEN 'bad_name'
                WHEN (abs(bid) < 100000000 AND abs(budget) < 100000000) IS NOT TRUE
                    THEN 'bad_amount'
                WHEN start_text IS NOT NULL AND start_date IS NULL
                  OR end_text IS NOT NULL AND end_date IS NULL THEN 'bad_date'
                WHEN owner_text IS NOT NULL AND a.id IS NULL THEN 'bad_advertiser'
           END AS fault
    FROM typed t LEFT JOIN advertiser a ON a.id = t.advertiser_id
), judged AS (
    SELECT *, fault IS NULL AND id NOT IN (SELECT id FROM campaign)
              AND line_id = min(line_id) OVER (PARTITION BY id, fault) AS accepted
    FROM checked
)
SELECT line_id, coalesce(fault, if(accepted, 'accepted', 'duplicate_id')) AS status,
       if(accepted, id, NULL) AS campaign_id,
       if(accepted, bid, NULL)::DECIMAL(10, 2) AS bid,
       if(accepted, budget, NULL)::DECIMAL(10, 2) AS budget,
       if(accepted, start_date, NULL) AS start_date,
       if(accepted, end_date, NULL) AS end_date,
       if(accepted, advertiser_id, NULL) AS advertiser_id
FROM judged
