SELECT * FROM bank_accounts ORDER BY district_id NULLS FIRST, account_id NULLS FIRST
