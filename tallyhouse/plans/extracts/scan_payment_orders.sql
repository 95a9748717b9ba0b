SELECT bigints[1] AS order_id, bigints[2] AS account_id, fields[3] AS bank_to,
       bigints[4] AS account_to, doubles[5] AS amount, fields[6] AS k_symbol
FROM data_lines
WHERE file_name = 'order.csv'
