SELECT status,
       CAST(sum(CAST(CAST(amount AS VARCHAR) AS DECIMAL(18, 2))) AS DOUBLE) / count(amount)
           AS average_amount
FROM bank_loans
GROUP BY status
