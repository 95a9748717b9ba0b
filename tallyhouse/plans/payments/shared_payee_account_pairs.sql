WITH uncommon AS (
    SELECT * FROM (SELECT DISTINCT account_id, bank, account FROM cleaned
                   WHERE type = 'DEBIT' AND bank <> 'OWN' AND account IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY bank, account) <= 50
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY account_id) AS payees FROM uncommon
)
SELECT a.account_id AS account_a, b.account_id AS account_b, count(*) AS shared_payees,
       count(*) / (a.payees + b.payees - count(*)) AS similarity
FROM sized a JOIN sized b USING (bank, account)
WHERE a.account_id < b.account_id
GROUP BY a.account_id, b.account_id, a.payees, b.payees
HAVING count(*) >= 3
