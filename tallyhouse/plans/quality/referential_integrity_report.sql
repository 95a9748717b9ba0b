SELECT 'transactions' AS child_table, 'account_id' AS child_column, count(*) AS child_rows,
       count(*) - count(account_id) AS null_rows, count(orphan) AS orphan_rows,
       count(DISTINCT orphan) AS orphan_keys
FROM bank_transactions
LEFT JOIN (SELECT account_id FROM bank_transactions EXCEPT SELECT account_id FROM bank_accounts)
    missing(orphan) ON orphan = account_id
UNION ALL
SELECT 'loans' AS child_table, 'account_id' AS child_column, count(*) AS child_rows,
       count(*) - count(account_id) AS null_rows, count(orphan) AS orphan_rows,
       count(DISTINCT orphan) AS orphan_keys
FROM bank_loans
LEFT JOIN (SELECT account_id FROM bank_loans EXCEPT SELECT account_id FROM bank_accounts)
    missing(orphan) ON orphan = account_id
UNION ALL
SELECT 'orders' AS child_table, 'account_id' AS child_column, count(*) AS child_rows,
       count(*) - count(account_id) AS null_rows, count(orphan) AS orphan_rows,
       count(DISTINCT orphan) AS orphan_keys
FROM bank_orders
LEFT JOIN (SELECT account_id FROM bank_orders EXCEPT SELECT account_id FROM bank_accounts)
    missing(orphan) ON orphan = account_id
UNION ALL
SELECT 'dispositions' AS child_table, 'account_id' AS child_column, count(*) AS child_rows,
       count(*) - count(account_id) AS null_rows, count(orphan) AS orphan_rows,
       count(DISTINCT orphan) AS orphan_keys
FROM bank_dispositions
LEFT JOIN (SELECT account_id FROM bank_dispositions EXCEPT SELECT account_id FROM bank_accounts)
    missing(orphan) ON orphan = account_id
UNION ALL
SELECT 'dispositions' AS child_table, 'client_id' AS child_column, count(*) AS child_rows,
       count(*) - count(client_id) AS null_rows, count(orphan) AS orphan_rows,
       count(DISTINCT orphan) AS orphan_keys
FROM bank_dispositions
LEFT JOIN (SELECT client_id FROM bank_dispositions EXCEPT SELECT client_id FROM bank_clients)
    missing(orphan) ON orphan = client_id
UNION ALL
SELECT 'cards' AS child_table, 'disp_id' AS child_column, count(*) AS child_rows,
       count(*) - count(disp_id) AS null_rows, count(orphan) AS orphan_rows,
       count(DISTINCT orphan) AS orphan_keys
FROM bank_cards
LEFT JOIN (SELECT disp_id FROM bank_cards EXCEPT SELECT disp_id FROM bank_dispositions)
    missing(orphan) ON orphan = disp_id
UNION ALL
SELECT 'accounts' AS child_table, 'district_id' AS child_column, count(*) AS child_rows,
       count(*) - count(district_id) AS null_rows, count(orphan) AS orphan_rows,
       count(DISTINCT orphan) AS orphan_keys
FROM bank_accounts
LEFT JOIN (SELECT district_id FROM bank_accounts EXCEPT SELECT district_id FROM bank_districts)
    missing(orphan) ON orphan = district_id
UNION ALL
SELECT 'clients' AS child_table, 'district_id' AS child_column, count(*) AS child_rows,
       count(*) - count(district_id) AS null_rows, count(orphan) AS orphan_rows,
       count(DISTINCT orphan) AS orphan_keys
FROM bank_clients
LEFT JOIN (SELECT district_id FROM bank_clients EXCEPT SELECT district_id FROM bank_districts)
    missing(orphan) ON orphan = district_id
