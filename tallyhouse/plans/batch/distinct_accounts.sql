SELECT DISTINCT account_id FROM bank_accounts
