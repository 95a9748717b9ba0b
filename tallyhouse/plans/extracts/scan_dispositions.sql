SELECT bigints[1] AS disp_id, bigints[2] AS client_id, bigints[3] AS account_id, fields[4] AS type
FROM data_lines
WHERE file_name = 'disp.csv'
