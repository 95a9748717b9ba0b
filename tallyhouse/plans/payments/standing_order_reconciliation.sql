SELECT o.*, CAST(count(DISTINCT month_start) AS INT) AS paid_months,
       min(day) AS first_paid_on, max(day) AS last_paid_on,
       CAST(date_diff('month', min(day), max(day)) + 1 - count(DISTINCT month_start) AS INT)
           AS skipped_months
FROM (SELECT DISTINCT order_id, account_id, bank_to, account_to, amount FROM bank_orders) o
LEFT JOIN (SELECT * FROM ledger WHERE type = 'DEBIT' AND operation = 'ORDER') t
    ON t.account_id = o.account_id AND bank = bank_to AND account = account_to
   AND money = CAST(CAST(o.amount AS VARCHAR) AS DECIMAL(18, 2))
GROUP BY ALL
