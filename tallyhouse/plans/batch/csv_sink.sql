SELECT * REPLACE (
    nullif(regexp_replace(date, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS date,
    nullif(regexp_replace(status, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS status)
FROM bank_loans
