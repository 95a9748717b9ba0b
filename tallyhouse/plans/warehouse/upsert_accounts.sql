SELECT * FROM updated_accounts
