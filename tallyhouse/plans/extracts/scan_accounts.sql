SELECT bigints[1] AS account_id, bigints[2] AS district_id, fields[3] AS frequency,
       fields[4] AS date
FROM data_lines
WHERE file_name = 'account.csv'
