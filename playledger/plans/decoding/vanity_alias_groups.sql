WITH RECURSIVE links AS (
    SELECT DISTINCT vanity_name, account_id
    FROM {{resolve_accounts}}
    WHERE vanity_name IS NOT NULL AND account_id IS NOT NULL
), reachable(account_id, other) AS (
    SELECT account_id, account_id FROM links
    UNION
    SELECT reachable.account_id, onward.account_id
    FROM reachable
    JOIN links ON links.account_id = reachable.other
    JOIN links AS onward ON onward.vanity_name = links.vanity_name
), grouped AS (
    SELECT account_id, min(other) AS group_id FROM reachable GROUP BY account_id
), sizes AS (
    SELECT
        group_id,
        count(DISTINCT account_id) AS group_accounts,
        count(DISTINCT vanity_name) AS group_names
    FROM grouped JOIN links USING (account_id)
    GROUP BY group_id
)
SELECT account_id, group_id, group_accounts, group_names FROM grouped JOIN sizes USING (group_id)
