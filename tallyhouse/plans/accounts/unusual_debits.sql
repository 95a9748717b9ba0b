WITH debits AS (
    SELECT * FROM cleaned WHERE type = 'DEBIT' AND amount > 0
), norms AS (
    SELECT account_id, operation, count(*) AS group_debits,
           list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount
    FROM debits GROUP BY account_id, operation HAVING count(*) >= 10
)
SELECT d.account_id, trans_id, date, d.operation, amount, median_amount, group_debits
FROM debits d
JOIN norms n ON d.account_id = n.account_id AND d.operation IS NOT DISTINCT FROM n.operation
WHERE money > 10 * CAST(CAST(median_amount AS VARCHAR) AS DECIMAL(18, 2))
