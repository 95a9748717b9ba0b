SELECT bigints[1] AS loan_id, bigints[2] AS account_id, fields[3] AS date, doubles[4] AS amount,
       ints[5] AS duration, doubles[6] AS payments, fields[7] AS status
FROM data_lines
WHERE file_name = 'loan.csv'
