SELECT DISTINCT account_id, day AS alert_on, min(day) OVER week AS first_deposit_on,
       count(*) OVER week AS deposits, sum(amount) OVER week AS total_amount
FROM (SELECT DISTINCT account_id, trans_id, day, amount FROM cleaned
      WHERE type = 'PRIJEM' AND operation = 'CASH' AND amount >= 9000 AND amount < 10000
        AND day IS NOT NULL)
WINDOW week AS (PARTITION BY account_id ORDER BY day RANGE INTERVAL 6 DAY PRECEDING)
QUALIFY deposits >= 3
