SELECT * FROM district_loans
