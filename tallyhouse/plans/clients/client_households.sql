WITH RECURSIVE links AS (
    SELECT DISTINCT client_id, account_id FROM bank_dispositions
    WHERE client_id IS NOT NULL AND account_id IS NOT NULL
), related(client_id, other_id) AS (
    SELECT client_id, client_id FROM links
    UNION
    SELECT r.client_id, b.client_id
    FROM related r JOIN links a ON a.client_id = r.other_id JOIN links b USING (account_id)
)
SELECT r.client_id, min(other_id) AS household_id, count(DISTINCT other_id) AS household_clients,
       count(DISTINCT account_id) AS household_accounts
FROM related r JOIN links l ON l.client_id = r.other_id
GROUP BY ALL
