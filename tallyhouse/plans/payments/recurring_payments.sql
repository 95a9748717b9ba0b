WITH RECURSIVE months AS (
    SELECT account_id, bank, account, money, month_start, max(day) AS last_paid_on
    FROM cleaned
    WHERE type = 'DEBIT' AND money > 0 AND day IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT *, 1 AS length FROM months
    UNION ALL
    SELECT m.*, length + 1
    FROM runs r JOIN months m USING (account_id, bank, account, money)
    WHERE m.month_start = r.month_start + INTERVAL 1 MONTH
)
SELECT account_id, bank, account, CAST(money AS DOUBLE) AS amount, max(length) AS longest_run,
       CAST(count(DISTINCT month_start) AS INT) AS paid_months, max(last_paid_on) AS last_paid_on,
       EXISTS (SELECT 1 FROM bank_orders o
               WHERE o.account_id = r.account_id AND bank_to = r.bank AND account_to = r.account
                 AND CAST(CAST(o.amount AS VARCHAR) AS DECIMAL(18, 2)) = r.money) AS has_order
FROM runs r
GROUP BY account_id, bank, account, money
HAVING max(length) >= 4
