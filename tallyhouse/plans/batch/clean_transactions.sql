SELECT account_id, * EXCLUDE (account_id, day, month_start, money) FROM cleaned
