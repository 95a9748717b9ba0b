WITH marked AS (
    SELECT *, coalesce(account_id IN (SELECT account_id FROM homes), false) AS kept,
           CAST(CAST(amount AS VARCHAR) AS DECIMAL(18, 2)) AS money
    FROM bank_transactions LEFT JOIN calendar USING (date)
)
SELECT CAST(date_trunc('month', day) AS DATE) AS month_start, count(*) AS rows_in,
       count(*) FILTER (kept) AS rows_kept,
       count(*) FILTER (account_id IS NULL) AS rows_null_account,
       count(account_id) FILTER (NOT kept) AS rows_unknown_account,
       count(*) FILTER (kept AND type = 'PRJIEM') AS rows_corrected,
       CAST(coalesce(sum(money) FILTER (kept), 0) AS DOUBLE) AS amount_kept,
       CAST(coalesce(sum(money) FILTER (NOT kept), 0) AS DOUBLE) AS amount_dropped
FROM marked
GROUP BY ALL
