WITH declared AS (
    SELECT file_name, list(column_name ORDER BY ordinal) AS expected
    FROM declared_columns GROUP BY file_name
), headers AS (
    SELECT file_name, chunk_id, line_text AS header,
           [translate(coalesce(name, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR name IN fields] AS names
    FROM text_lines WHERE is_header
)
SELECT file_name, chunk_id,
       CASE WHEN header IS NULL THEN 'empty' WHEN names = expected THEN 'ok'
            WHEN list_sort(names) = list_sort(expected) THEN 'reordered'
            ELSE 'different' END AS verdict,
       count(line_id) AS data_lines, count(*) FILTER (line_text = header) AS repeated_headers
FROM (SELECT DISTINCT file_name, chunk_id FROM bank_extract_lines)
JOIN declared USING (file_name)
LEFT JOIN headers USING (file_name, chunk_id)
LEFT JOIN data_lines USING (file_name, chunk_id)
GROUP BY ALL
