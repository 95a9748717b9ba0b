SELECT * FROM bank_transactions SEMI JOIN bank_accounts USING (account_id)
