SELECT bigints[1] AS card_id, bigints[2] AS disp_id, fields[3] AS type, fields[4] AS issued
FROM data_lines
WHERE file_name = 'card.csv'
