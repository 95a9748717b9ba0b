WITH legs AS (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY account_id, account, amount, type ORDER BY day, trans_id) AS INT) AS pair_no
    FROM (SELECT DISTINCT trans_id, account_id, account, amount, day, type
          FROM ledger WHERE bank = 'OWN')
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT payer, payee, amount, pair_no, d.trans_id AS debit_trans_id, c.trans_id AS credit_trans_id,
       CAST(c.day - d.day AS INT) AS lag_days,
       CASE WHEN c.day IS NULL THEN 'no_credit' WHEN d.day IS NULL THEN 'no_debit'
            WHEN lag_days BETWEEN 0 AND 2 THEN 'matched' ELSE 'out_of_time' END AS outcome
FROM (SELECT *, account_id AS payer, account AS payee FROM legs WHERE type = 'DEBIT') d
FULL JOIN (SELECT *, account AS payer, account_id AS payee FROM legs WHERE type = 'PRIJEM') c
    USING (payer, payee, amount, pair_no)
