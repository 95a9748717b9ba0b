SELECT DISTINCT account_id, day AS booked_on,
       CAST(sum(money) OVER (PARTITION BY account_id, day) AS DOUBLE) AS spend_day,
       CAST(sum(money) OVER (w RANGE INTERVAL 6 DAY PRECEDING) AS DOUBLE) AS spend_7d,
       CAST(sum(money) OVER (w RANGE INTERVAL 29 DAY PRECEDING) AS DOUBLE) AS spend_30d,
       count(*) OVER (w RANGE INTERVAL 29 DAY PRECEDING) AS debits_30d
FROM cleaned
WHERE type = 'DEBIT' AND amount IS NOT NULL AND day IS NOT NULL
WINDOW w AS (PARTITION BY account_id ORDER BY day)
