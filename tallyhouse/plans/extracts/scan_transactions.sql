SELECT bigints[1] AS trans_id, bigints[2] AS account_id, fields[3] AS date, fields[4] AS type,
       fields[5] AS operation, doubles[6] AS amount, doubles[7] AS balance, fields[8] AS k_symbol,
       fields[9] AS branch, fields[10] AS bank, bigints[11] AS account
FROM data_lines
WHERE file_name = 'trans.csv'
