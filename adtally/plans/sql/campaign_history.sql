-- The periods in which each campaign kept one bid and budget.
WITH versions AS (
    SELECT campaign_id, updated_at, change_id, bid, budget FROM campaign_updates
    UNION ALL
    SELECT id, updated_at, NULL, bid, budget FROM campaign
), counted AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY campaign_id, updated_at ORDER BY change_id DESC NULLS LAST) = 1
), changes AS (
    SELECT * FROM counted
    WINDOW timeline AS (PARTITION BY campaign_id ORDER BY updated_at NULLS FIRST)
    QUALIFY bid IS DISTINCT FROM lag(bid) OVER timeline
         OR budget IS DISTINCT FROM lag(budget) OVER timeline
)
SELECT campaign_id, (row_number() OVER history)::INT AS version, bid, budget,
       updated_at AS valid_from, lead(updated_at) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY campaign_id ORDER BY updated_at NULLS FIRST)
