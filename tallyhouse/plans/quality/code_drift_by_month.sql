WITH shares AS (
    SELECT column_name, month_start, code,
           sum(count(*)) OVER (PARTITION BY column_name, month_start) AS bookings,
           count(*) / bookings AS share
    FROM (SELECT CAST(date_trunc('month', day) AS DATE) AS month_start,
                 unnest(['type', 'operation', 'k_symbol', 'branch', 'bank']) AS column_name,
                 unnest([type, operation, k_symbol, branch, bank]) AS code
          FROM bank_transactions JOIN calendar USING (date))
    GROUP BY column_name, month_start, code
), changes AS (
    SELECT column_name, month_start, code, max(bookings) AS bookings, sum(share) AS change,
           bool_or(share < 0) AS seen_before
    FROM (SELECT * FROM shares
          UNION ALL
          SELECT column_name, CAST(month_start + INTERVAL 1 MONTH AS DATE), code, NULL, -share
          FROM shares)
    GROUP BY ALL
)
SELECT column_name, month_start, CAST(max(bookings) AS BIGINT) AS bookings,
       sum(abs(change)) / 2 AS drift, first(code ORDER BY abs(change) DESC, code DESC) AS top_value,
       first(change ORDER BY abs(change) DESC, code DESC) AS top_change
FROM changes
GROUP BY column_name, month_start
HAVING max(bookings) > 0 AND bool_or(seen_before)
