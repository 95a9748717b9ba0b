SELECT * EXCLUDE (day, month_start, money), count(*) OVER (PARTITION BY trans_id) AS copies
FROM cleaned
WHERE trans_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY trans_id
    ORDER BY list_count([date, type, operation, k_symbol, branch, bank])
                 + list_count([amount, balance, account]) DESC,
             account_id, date, type, operation, amount, balance, k_symbol, branch, bank, account) = 1
