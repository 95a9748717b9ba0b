SELECT * EXCLUDE (day, month_start, money) FROM ledger
