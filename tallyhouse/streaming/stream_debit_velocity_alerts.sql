SELECT account_id, to_timestamp((floor(micros / 900e6) - quarters_back) * 900) AS window_start,
       count(*) AS debits, CAST(coalesce(sum(money), 0) AS DOUBLE) AS total_amount
FROM (SELECT *, unnest(range(4)) AS quarters_back FROM new_bookings)
WHERE type = 'DEBIT' AND account_id IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 5
