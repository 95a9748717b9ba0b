WITH days AS (
    SELECT account_id,
           CAST(unnest(generate_series(min(day), DATE '2023-12-31', INTERVAL 1 DAY)) AS DATE) AS day
    FROM closings GROUP BY account_id
)
SELECT account_id, CAST(date_trunc('month', day) AS DATE) AS month_start,
       CAST(count(*) AS INT) AS covered_days,
       CAST(count(*) FILTER (balance < 0) AS INT) AS overdrawn_days,
       CAST(sum(CAST(CAST(balance AS VARCHAR) AS DECIMAL(18, 2))) AS DOUBLE) / count(*)
           AS average_balance
FROM days ASOF JOIN closings USING (account_id, day)
GROUP BY ALL
