SELECT loan_id, l.account_id, granted_on, count(day) AS bookings,
       CAST(coalesce(sum(money) FILTER (type = 'PRIJEM'), 0) AS DOUBLE) AS credits,
       CAST(coalesce(sum(money) FILTER (type = 'DEBIT'), 0) AS DOUBLE) AS debits,
       min(balance) AS lowest_balance, avg(balance) AS mean_balance,
       count(DISTINCT day) FILTER (balance < 0) AS overdrawn_days
FROM (SELECT DISTINCT loan_id, account_id, day AS granted_on
      FROM bank_loans JOIN calendar USING (date)
      WHERE loan_id IS NOT NULL AND account_id IS NOT NULL) l
LEFT JOIN ledger t ON t.account_id = l.account_id AND granted_on - day BETWEEN 1 AND 90
GROUP BY ALL
