WITH erased AS (
    SELECT account_id FROM latest_updates WHERE change_kind = 'D'
    EXCEPT SELECT account_id FROM bank_loans WHERE status IS DISTINCT FROM 'A'
), rights AS (
    SELECT *, coalesce(account_id IN (FROM erased), false) AS goes FROM bank_dispositions
), fates(table_name, goes, is_named) AS (
    SELECT 'accounts', account_id IN (FROM erased), false FROM bank_accounts
    UNION ALL SELECT 'dispositions', goes, false FROM rights
    UNION ALL SELECT 'loans', account_id IN (FROM erased), false FROM bank_loans
    UNION ALL SELECT 'orders', account_id IN (FROM erased), false FROM bank_orders
    UNION ALL
    SELECT 'transactions', account_id IN (FROM erased), bank = 'OWN' AND account IN (FROM erased)
    FROM bank_transactions
    UNION ALL
    SELECT 'cards', disp_id IN (SELECT disp_id FROM rights GROUP BY 1 HAVING bool_and(goes)), false
    FROM bank_cards
    UNION ALL
    SELECT 'clients',
           client_id IN (SELECT client_id FROM rights GROUP BY 1 HAVING bool_and(goes)), false
    FROM bank_clients
)
SELECT table_name, count(fates.table_name) AS rows_before, count(*) FILTER (goes) AS rows_removed,
       rows_before - rows_removed AS rows_after,
       count(*) FILTER (is_named AND goes IS NOT TRUE) AS rows_masked
FROM (VALUES ('accounts'), ('dispositions'), ('loans'), ('orders'), ('transactions'), ('cards'),
             ('clients')) names(table_name)
LEFT JOIN fates USING (table_name)
GROUP BY table_name
