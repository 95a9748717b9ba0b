SELECT *, CASE WHEN account_id IS NULL THEN 'null_account' ELSE 'unknown_account' END AS reason
FROM bank_transactions ANTI JOIN bank_accounts USING (account_id)
