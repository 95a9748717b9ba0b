SELECT CAST(grouping(branch, operation, booking_year) AS INT) AS rolled_up,
       branch, operation, booking_year, count(*) AS bookings, count(DISTINCT account_id) AS accounts,
       CAST(coalesce(sum(money) FILTER (type = 'PRIJEM'), 0) AS DOUBLE) AS credits,
       CAST(coalesce(sum(money) FILTER (type = 'DEBIT'), 0) AS DOUBLE) AS debits
FROM (SELECT *, CAST(year(day) AS INT) AS booking_year FROM cleaned)
GROUP BY CUBE (branch, operation, booking_year)
HAVING count(*) > 0
