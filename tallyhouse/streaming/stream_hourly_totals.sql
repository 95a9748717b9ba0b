SELECT to_timestamp(floor(micros / 3600e6) * 3600) AS hour_start, operation,
       count(*) FILTER (NOT late) AS bookings,
       CAST(coalesce(sum(money) FILTER (NOT late AND type = 'PRIJEM'), 0) AS DOUBLE) AS credits,
       CAST(coalesce(sum(money) FILTER (NOT late AND type = 'DEBIT'), 0) AS DOUBLE) AS debits,
       count(*) FILTER (late) AS late_bookings
FROM (SELECT *, received_at > posted_at + INTERVAL 2 HOUR AS late FROM new_bookings)
GROUP BY ALL
