WITH checked AS (
    SELECT line_id, count(*) AS declared,
           arg_min(column_name, ordinal) FILTER (reads_null AND field IS NOT NULL) AS bad_column
    FROM cells GROUP BY line_id
)
SELECT line_id, file_name,
       CASE WHEN len(fields) < declared THEN 'too_few_fields'
            WHEN len(fields) > declared THEN 'too_many_fields' ELSE 'bad_number' END AS reason,
       CAST(len(fields) AS INT) AS field_count, bad_column, line_text
FROM data_lines JOIN checked USING (line_id)
WHERE len(fields) <> declared OR bad_column IS NOT NULL
