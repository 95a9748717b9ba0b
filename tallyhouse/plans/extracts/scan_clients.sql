SELECT bigints[1] AS client_id, fields[2] AS gender, fields[3] AS birth_date,
       bigints[4] AS district_id
FROM data_lines
WHERE file_name = 'client.csv'
