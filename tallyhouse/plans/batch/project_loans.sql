SELECT loan_id, account_id, amount FROM bank_loans
