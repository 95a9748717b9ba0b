WITH events AS (
    (SELECT account_id, changed_at, change_kind = 'D' AS removed, district_id, frequency
     FROM bank_account_updates
     QUALIFY row_number() OVER (PARTITION BY account_id, changed_at ORDER BY update_id DESC) = 1)
    UNION ALL
    (SELECT account_id, NULL, false, district_id, frequency
     FROM bank_accounts
     QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY district_id, frequency) = 1)
), changes AS (
    SELECT * FROM events
    WHERE account_id IS NOT NULL
    WINDOW w AS (PARTITION BY account_id ORDER BY changed_at NULLS FIRST)
    QUALIFY removed OR lag(removed, 1, true) OVER w
         OR district_id IS DISTINCT FROM lag(district_id) OVER w
         OR frequency IS DISTINCT FROM lag(frequency) OVER w
)
SELECT account_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY account_id ORDER BY changed_at NULLS FIRST) AS valid_to,
       district_id, frequency
FROM changes
QUALIFY NOT removed
