WITH months AS (
    SELECT account_id,
           CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE)
               AS month_start
    FROM cleaned GROUP BY account_id
), flows AS (
    SELECT account_id, month_start, count(day) AS bookings,
           CAST(coalesce(sum(money) FILTER (type = 'PRIJEM'), 0) AS DOUBLE) AS credits,
           CAST(coalesce(sum(money) FILTER (type = 'DEBIT'), 0) AS DOUBLE) AS debits
    FROM months LEFT JOIN cleaned USING (account_id, month_start)
    GROUP BY ALL
)
SELECT f.*, lag(balance) OVER (PARTITION BY f.account_id ORDER BY month_start) AS opening_balance,
       balance AS closing_balance
FROM flows f ASOF LEFT JOIN closings c ON f.account_id = c.account_id AND last_day(month_start) >= day
