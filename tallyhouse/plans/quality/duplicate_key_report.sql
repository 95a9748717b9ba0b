WITH ids(table_name, key_value, copies, versions) AS (
    SELECT 'accounts', account_id, count(*), count(DISTINCT t)
    FROM bank_accounts t GROUP BY account_id
    UNION ALL
    SELECT 'cards', card_id, count(*), count(DISTINCT t)
    FROM bank_cards t GROUP BY card_id
    UNION ALL
    SELECT 'clients', client_id, count(*), count(DISTINCT t)
    FROM bank_clients t GROUP BY client_id
    UNION ALL
    SELECT 'dispositions', disp_id, count(*), count(DISTINCT t)
    FROM bank_dispositions t GROUP BY disp_id
    UNION ALL
    SELECT 'districts', district_id, count(*), count(DISTINCT t)
    FROM bank_districts t GROUP BY district_id
    UNION ALL
    SELECT 'loans', loan_id, count(*), count(DISTINCT t)
    FROM bank_loans t GROUP BY loan_id
    UNION ALL
    SELECT 'orders', order_id, count(*), count(DISTINCT t)
    FROM bank_orders t GROUP BY order_id
    UNION ALL
    SELECT 'transactions', trans_id, count(*), count(DISTINCT t)
    FROM bank_transactions t GROUP BY trans_id
)
SELECT *, versions > 1 AS conflicting FROM ids WHERE key_value IS NOT NULL AND copies > 1
