SELECT account_id, bank, account, CAST(money AS DOUBLE) AS amount, trans_id, day AS booked_on,
       lag(trans_id) OVER series AS earlier_trans_id,
       CAST(day - lag(day) OVER series AS INT) AS days_apart
FROM (SELECT account_id, bank, account, money, trans_id, min(day) AS day
      FROM cleaned WHERE type = 'DEBIT' AND money > 0 GROUP BY ALL)
WHERE COLUMNS(*) IS NOT NULL
WINDOW series AS (PARTITION BY account_id, bank, account, money ORDER BY day, trans_id)
QUALIFY days_apart <= 3
