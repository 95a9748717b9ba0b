WITH scheduled AS (
    SELECT account_id, CAST(CAST(payments AS VARCHAR) AS DECIMAL(18, 2)) AS instalment,
           day + to_months(CAST(unnest(range(1, duration + 1)) AS INT)) <= DATE '2023-12-31' AS is_due
    FROM (SELECT DISTINCT * FROM bank_loans) JOIN calendar USING (date)
    WHERE account_id IS NOT NULL AND payments IS NOT NULL AND duration > 0
), due AS (
    SELECT account_id, count(*) FILTER (is_due) AS instalments_due,
           coalesce(sum(instalment) FILTER (is_due), 0) AS owed
    FROM scheduled GROUP BY ALL
), repaid AS (
    SELECT account_id, sum(money) AS paid
    FROM (SELECT DISTINCT * FROM ledger)
    WHERE type = 'DEBIT' AND k_symbol = 'LOAN' AND day <= DATE '2023-12-31'
    GROUP BY ALL
)
SELECT account_id, instalments_due, CAST(owed AS DOUBLE) AS amount_due,
       CAST(coalesce(paid, 0) AS DOUBLE) AS amount_paid,
       CAST(greatest(owed - coalesce(paid, 0), 0) AS DOUBLE) AS arrears
FROM due LEFT JOIN repaid USING (account_id)
