-- The latest of all candidate impressions of each click.
SELECT k.id AS click_id, k.campaign_id, k.created_at AS clicked_at, i.id AS impression_id,
       epoch_us(k.created_at) - epoch_us(i.created_at) AS delay_us
FROM ad_clicks k
LEFT JOIN ad_impressions i
  ON i.campaign_id = k.campaign_id
 AND i.created_at BETWEEN k.created_at - INTERVAL 120 SECOND AND k.created_at - INTERVAL 1 SECOND
QUALIFY row_number() OVER (PARTITION BY k.id ORDER BY i.created_at DESC, i.id DESC) = 1
