-- Advertisers that share their normalized name.
WITH named AS (
    SELECT id, trim(regexp_replace(translate(
               name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           ), ' +', ' ', 'g'), ' ') AS name_key
    FROM advertiser
)
SELECT id AS advertiser_id, name_key, min(id) OVER namesakes AS first_id,
       count(*) OVER namesakes AS group_size,
       (SELECT count(*) FROM campaign c WHERE c.advertiser_id = named.id) AS campaigns
FROM named
WHERE name_key <> ''
WINDOW namesakes AS (PARTITION BY name_key)
QUALIFY group_size > 1
