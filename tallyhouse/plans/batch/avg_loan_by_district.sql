SELECT district_id, average_amount FROM district_loans
