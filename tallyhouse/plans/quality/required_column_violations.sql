WITH counts AS (
    SELECT 'accounts' AS table_name, count(*) AS row_count,
           count(COLUMNS(*)) FROM bank_accounts
    UNION ALL BY NAME
    SELECT 'cards' AS table_name, count(*) AS row_count,
           count(COLUMNS(*)) FROM bank_cards
    UNION ALL BY NAME
    SELECT 'clients' AS table_name, count(*) AS row_count,
           count(COLUMNS(*)) FROM bank_clients
    UNION ALL BY NAME
    SELECT 'dispositions' AS table_name, count(*) AS row_count,
           count(COLUMNS(*)) FROM bank_dispositions
    UNION ALL BY NAME
    SELECT 'districts' AS table_name, count(*) AS row_count,
           count(COLUMNS('district_id')) FROM bank_districts
    UNION ALL BY NAME
    SELECT 'loans' AS table_name, count(*) AS row_count,
           count(COLUMNS(*)) FROM bank_loans
    UNION ALL BY NAME
    SELECT 'orders' AS table_name, count(*) AS row_count,
           count(COLUMNS(* EXCLUDE (k_symbol))) FROM bank_orders
    UNION ALL BY NAME
    SELECT 'transactions' AS table_name, count(*) AS row_count,
           count(COLUMNS(* EXCLUDE (operation, k_symbol, branch, bank, account))) FROM bank_transactions
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count,
       filled = row_count AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count))
      INTO NAME column_name VALUE filled)
