WITH accounts AS (
    SELECT bigints[1] AS account_id, bigints[2] AS district_id
    FROM data_lines WHERE file_name = 'account.csv'
), loans AS (
    SELECT bigints[2] AS account_id, doubles[4] AS amount
    FROM data_lines WHERE file_name = 'loan.csv'
)
SELECT 'transactions' AS output_name, bigints[2] AS account_id, bigints[1] AS trans_id,
       fields[3] AS date, CASE fields[4] WHEN 'PRJIEM' THEN 'PRIJEM' ELSE fields[4] END AS type,
       fields[5] AS operation, doubles[6] AS amount, doubles[7] AS balance, fields[8] AS k_symbol,
       fields[9] AS branch, fields[10] AS bank, bigints[11] AS account
FROM data_lines
WHERE file_name = 'trans.csv' AND bigints[2] IN (SELECT account_id FROM accounts)
UNION ALL BY NAME
SELECT 'loan_averages' AS output_name, district_id, avg(amount) AS average_amount
FROM loans LEFT JOIN accounts USING (account_id)
GROUP BY district_id
