SELECT bank, account, count(*) AS estimated_bookings
FROM cleaned
WHERE bank IS NOT NULL AND account IS NOT NULL
GROUP BY bank, account
QUALIFY 200 * count(*) >= sum(count(*)) OVER ()
