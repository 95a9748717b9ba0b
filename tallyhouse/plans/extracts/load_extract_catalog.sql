SELECT table_name, column_name, ordinal, data_type, count(line_id) AS row_count,
       count(*) FILTER (reads_null) AS null_count
FROM declared_columns LEFT JOIN cells USING (table_name, column_name, ordinal)
GROUP BY ALL
