WITH layouts AS (
    SELECT file_name, chunk_id, [lower(name) FOR name IN fields] AS names,
           ['loan_id', 'account_id', 'date', 'amount', 'duration', 'payments', 'status'] AS declared,
           CASE WHEN list_sort(names) = list_sort(declared) THEN names ELSE declared END AS layout
    FROM text_lines WHERE is_header AND file_name = 'loan.csv'
)
SELECT bigints[list_position(layout, 'loan_id')] AS loan_id,
       bigints[list_position(layout, 'account_id')] AS account_id,
       fields[list_position(layout, 'date')] AS date,
       doubles[list_position(layout, 'amount')] AS amount,
       ints[list_position(layout, 'duration')] AS duration,
       doubles[list_position(layout, 'payments')] AS payments,
       fields[list_position(layout, 'status')] AS status,
       layout <> declared AS realigned
FROM data_lines JOIN layouts USING (file_name, chunk_id)
