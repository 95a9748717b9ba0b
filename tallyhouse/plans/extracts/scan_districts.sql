SELECT bigints[1] AS district_id, fields[2] AS a2, fields[3] AS a3, ints[4] AS a4, ints[5] AS a5,
       ints[6] AS a6, ints[7] AS a7, ints[8] AS a8, ints[9] AS a9, doubles[10] AS a10,
       doubles[11] AS a11, doubles[12] AS a12, doubles[13] AS a13, ints[14] AS a14, ints[15] AS a15,
       ints[16] AS a16
FROM data_lines
WHERE file_name = 'district.csv'
