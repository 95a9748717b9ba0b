WITH access AS (
    SELECT DISTINCT client_id, account_id FROM bank_dispositions JOIN homes USING (account_id)
)
SELECT client_id, coalesce(accounts, 0) AS accounts, coalesce(cards, 0) AS cards,
       coalesce(loans, 0) AS loans, coalesce(loan_amount, 0) AS loan_amount,
       coalesce(standing_orders, 0) AS standing_orders, coalesce(bookings, 0) AS bookings,
       last_booked_on
FROM (SELECT DISTINCT client_id FROM bank_clients WHERE client_id IS NOT NULL)
NATURAL LEFT JOIN (SELECT client_id, count(*) AS accounts FROM access GROUP BY ALL)
NATURAL LEFT JOIN (SELECT client_id, count(DISTINCT card_id) AS cards
                   FROM bank_dispositions JOIN bank_cards USING (disp_id) GROUP BY ALL)
NATURAL LEFT JOIN (SELECT client_id, count(*) AS loans, sum(amount) AS loan_amount
                   FROM access JOIN bank_loans USING (account_id) GROUP BY ALL)
NATURAL LEFT JOIN (SELECT client_id, count(*) AS standing_orders
                   FROM access JOIN bank_orders USING (account_id) GROUP BY ALL)
NATURAL LEFT JOIN (SELECT client_id, count(*) AS bookings, max(day) AS last_booked_on
                   FROM access JOIN ledger USING (account_id) GROUP BY ALL)
