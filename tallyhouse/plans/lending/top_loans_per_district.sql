SELECT district_id,
       CAST(row_number() OVER (PARTITION BY district_id ORDER BY amount DESC, loan_id, account_id)
            AS INT) AS place,
       loan_id, account_id, amount,
       amount / nullif(avg(amount) OVER (PARTITION BY district_id), 0) AS ratio_to_average
FROM (SELECT DISTINCT loan_id, account_id, amount FROM bank_loans WHERE amount IS NOT NULL)
LEFT JOIN homes USING (account_id)
QUALIFY place <= 10
