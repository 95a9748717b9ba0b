WITH recleaned AS (
    SELECT * FROM ledger SEMI JOIN updated_accounts USING (account_id)
), delta AS (
    SELECT *, 'added' AS effect FROM (FROM recleaned EXCEPT ALL FROM cleaned)
    UNION ALL
    SELECT *, 'removed' FROM (FROM cleaned EXCEPT ALL FROM recleaned)
)
SELECT account_id, * EXCLUDE (account_id, day, month_start, money) FROM delta
