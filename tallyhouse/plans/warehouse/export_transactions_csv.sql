WITH trimmed AS (
    SELECT account_id, trans_id, amount, balance, account,
           nullif(regexp_replace(COLUMNS('^(date|type|operation|k_symbol|branch|bank)$'),
                                 '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS '\1'
    FROM cleaned
)
SELECT account_id, trans_id, date, type, operation, amount, balance, k_symbol, branch, bank, account
FROM trimmed
