WITH entries AS (
    SELECT DISTINCT account_id, day, trans_id, type, amount, balance, money,
           CAST(CAST(balance AS VARCHAR) AS DECIMAL(18, 2)) AS held
    FROM cleaned
    WHERE type IN ('PRIJEM', 'DEBIT')
      AND day IS NOT NULL AND trans_id IS NOT NULL AND amount IS NOT NULL AND balance IS NOT NULL
), chained AS (
    SELECT *, lag(trans_id) OVER w AS previous_trans_id,
           lag(held) OVER w + CASE type WHEN 'DEBIT' THEN -money ELSE money END AS expected
    FROM entries
    WINDOW w AS (PARTITION BY account_id ORDER BY day, trans_id, type, amount, balance)
)
SELECT account_id, trans_id, day AS booked_on, previous_trans_id,
       CAST(expected AS DOUBLE) AS expected_balance, balance, CAST(held - expected AS DOUBLE) AS gap
FROM chained
WHERE held <> expected
