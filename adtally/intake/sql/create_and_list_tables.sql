-- Four filled source tables and six empty warehouse tables.
SELECT 'advertiser' AS table_name, count(*) AS row_count FROM advertiser
UNION ALL SELECT 'campaign', count(*) FROM campaign
UNION ALL SELECT 'ad_impressions', count(*) FROM ad_impressions
UNION ALL SELECT 'ad_clicks', count(*) FROM ad_clicks
UNION ALL SELECT unnest(['time_dimension', 'campaign_dimension', 'fact_impressions', 'fact_clicks',
                         'daily_impressions', 'daily_clicks']), 0
