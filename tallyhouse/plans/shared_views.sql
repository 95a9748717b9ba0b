-- Views that the jobs' SQL statements share.
WITH RECURSIVE
calendar AS (
    SELECT date, CAST(date AS DATE) AS day
    FROM (
        SELECT date FROM bank_transactions UNION SELECT date FROM bank_loans
        UNION SELECT date FROM bank_accounts UNION SELECT birth_date FROM bank_clients
    )
    WHERE regexp_full_match(date, '\d{4}-\d\d-\d\d') AND TRY_CAST(date AS DATE) >= DATE '0001-01-01'
),
ledger AS (
    SELECT t.* REPLACE (CASE type WHEN 'PRJIEM' THEN 'PRIJEM' ELSE type END AS type),
           day, CAST(date_trunc('month', day) AS DATE) AS month_start,
           CAST(CAST(amount AS VARCHAR) AS DECIMAL(18, 2)) AS money
    FROM bank_transactions t LEFT JOIN calendar USING (date)
),
cleaned AS (
    SELECT * FROM ledger WHERE account_id IN (SELECT account_id FROM bank_accounts)
),
closings AS (
    SELECT account_id, day, balance
    FROM cleaned
    WHERE day IS NOT NULL AND balance IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id, day ORDER BY trans_id DESC NULLS LAST, balance DESC) = 1
),
transfers AS (
    SELECT account_id AS payer, account AS payee, amount, day
    FROM cleaned
    WHERE type = 'DEBIT' AND bank = 'OWN' AND amount > 0 AND account <> account_id
      AND account IN (SELECT account_id FROM bank_accounts)
),
homes AS (
    SELECT account_id, min(district_id) AS district_id, min(day) AS opened_on
    FROM bank_accounts LEFT JOIN calendar USING (date)
    WHERE account_id IS NOT NULL
    GROUP BY account_id
),
district_loans AS (
    SELECT district_id, count(*) AS loans, avg(amount) AS average_amount
    FROM bank_loans LEFT JOIN bank_accounts USING (account_id)
    GROUP BY district_id
),
latest_updates AS (
    SELECT * FROM bank_account_updates
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, update_id DESC) = 1
),
updated_accounts AS (
    SELECT *, CAST(NULL AS TIMESTAMPTZ) AS changed_at
    FROM bank_accounts ANTI JOIN latest_updates USING (account_id)
    UNION ALL
    SELECT account_id, district_id, frequency, date, changed_at
    FROM latest_updates WHERE change_kind <> 'D'
),
messages AS (
    SELECT DISTINCT * REPLACE (CASE type WHEN 'PRJIEM' THEN 'PRIJEM' ELSE type END AS type)
    FROM bank_transaction_feed
),
latest_messages AS (
    SELECT * FROM messages
    WHERE trans_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY posted_at DESC, feed_id DESC) = 1
),
new_bookings AS (
    SELECT *, epoch_us(posted_at) AS micros,
           CAST(CAST(amount AS VARCHAR) AS DECIMAL(18, 2)) AS money
    FROM messages WHERE change_kind = 'I'
),
declared_columns AS (
    SELECT file_name, name AS table_name, column_name, CAST(ordinal_position AS INT) AS ordinal,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                ELSE lower(data_type) END AS data_type
    FROM (VALUES ('account.csv', 'accounts'), ('card.csv', 'cards'), ('client.csv', 'clients'),
                 ('disp.csv', 'dispositions'), ('district.csv', 'districts'), ('loan.csv', 'loans'),
                 ('order.csv', 'orders'), ('trans.csv', 'transactions')) files(file_name, name)
    JOIN information_schema.columns c ON c.table_name = 'bank_' || name
),
text_lines AS (
    SELECT *, row_number() OVER (PARTITION BY file_name, chunk_id ORDER BY line_no, line_id) = 1
              AS is_header,
           [nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '\"', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line_text || ';', '("(?:[^"\\]|\\.)*"|[^;]*);', 1)]
              AS fields
    FROM bank_extract_lines
    WHERE regexp_matches(line_text, '\S') AND file_name IN (SELECT file_name FROM declared_columns)
),
data_lines AS (
    SELECT *,
           [TRY_CAST(regexp_extract(field, '^[+-]?\d+$') AS BIGINT) FOR field IN fields] AS bigints,
           [TRY_CAST(regexp_extract(field, '^[+-]?\d+$') AS INT) FOR field IN fields] AS ints,
           [TRY_CAST(CASE WHEN regexp_full_match(field, '-?Inf|\s*[+-]?(NaN|Infinity)\s*') THEN field
                          ELSE regexp_extract(field, '^\s*([0-9.eE+-]+)[dDfF]?\s*$', 1) END AS DOUBLE)
            FOR field IN fields] AS doubles
    FROM text_lines WHERE NOT is_header
),
cells AS (
    SELECT line_id, table_name, column_name, ordinal, fields[ordinal] AS field,
           CASE data_type WHEN 'bigint' THEN bigints[ordinal] IS NULL
                          WHEN 'int' THEN ints[ordinal] IS NULL
                          WHEN 'double' THEN doubles[ordinal] IS NULL
                          ELSE fields[ordinal] IS NULL END AS reads_null
    FROM data_lines JOIN declared_columns USING (file_name)
)
