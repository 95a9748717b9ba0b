SELECT account_id, loan_id, amount, district_id
FROM bank_loans LEFT JOIN bank_accounts USING (account_id)
