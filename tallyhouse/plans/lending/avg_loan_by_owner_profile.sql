WITH owners AS (
    SELECT account_id, min(client_id) AS client_id
    FROM bank_dispositions WHERE type = 'OWNER' GROUP BY ALL
), persons AS (
    SELECT client_id, min(gender) AS gender, min(day) AS born_on
    FROM bank_clients LEFT JOIN calendar ON date = birth_date GROUP BY ALL
), aged AS (
    SELECT gender, amount,
           CAST(strftime(day, '%Y%m%d') AS INT) - CAST(strftime(born_on, '%Y%m%d') AS INT) AS span
    FROM bank_loans
    LEFT JOIN calendar USING (date)
    LEFT JOIN owners USING (account_id)
    LEFT JOIN persons USING (client_id)
)
SELECT gender, CASE WHEN span >= 0 THEN span // 100000 * 10 END AS age_band, count(*) AS loans,
       avg(amount) AS average_amount
FROM aged
GROUP BY ALL
