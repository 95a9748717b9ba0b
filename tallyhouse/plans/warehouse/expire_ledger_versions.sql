WITH kept AS (
    SELECT DISTINCT CAST(received_at AS DATE) AS version_day FROM messages ORDER BY 1 DESC LIMIT 7
), deciding AS (
    SELECT * FROM kept JOIN messages ON CAST(received_at AS DATE) <= version_day
    WHERE trans_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY version_day, trans_id ORDER BY posted_at DESC, feed_id DESC) = 1
), versions AS (
    SELECT version_day, account_id, date, type, amount
    FROM (SELECT * FROM kept, ledger) ANTI JOIN deciding USING (version_day, trans_id)
    UNION ALL
    SELECT version_day, account_id, date, type, amount FROM deciding WHERE change_kind <> 'D'
), dated AS (
    SELECT *, CAST(CAST(amount AS VARCHAR) AS DECIMAL(18, 2)) AS money,
           CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001'
                THEN CAST(date_trunc('month', TRY_CAST(date AS DATE)) AS DATE) END AS month_start
    FROM versions
    WHERE account_id IN (SELECT account_id FROM bank_accounts)
)
SELECT version_day, month_start, count(*) AS bookings,
       CAST(coalesce(sum(money) FILTER (type = 'PRIJEM'), 0) AS DOUBLE) AS credits,
       CAST(coalesce(sum(money) FILTER (type = 'DEBIT'), 0) AS DOUBLE) AS debits
FROM dated
GROUP BY version_day, month_start
