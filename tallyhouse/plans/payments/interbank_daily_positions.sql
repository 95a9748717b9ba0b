SELECT bank, day AS booked_on, count(*) AS bookings,
       CAST(coalesce(sum(money) FILTER (type = 'PRIJEM'), 0) AS DOUBLE) AS received,
       CAST(coalesce(sum(money) FILTER (type = 'DEBIT'), 0) AS DOUBLE) AS sent,
       CAST(sum(signed) AS DOUBLE) AS net,
       CAST(sum(sum(signed)) OVER (PARTITION BY bank ORDER BY day) AS DOUBLE) AS cumulative_net
FROM (SELECT *, coalesce(CASE type WHEN 'DEBIT' THEN -money ELSE money END, 0) AS signed FROM cleaned)
WHERE type IN ('PRIJEM', 'DEBIT') AND bank <> 'OWN' AND day IS NOT NULL
GROUP BY bank, day
