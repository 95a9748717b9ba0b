SELECT d.feed_id AS debit_feed_id, c.feed_id AS credit_feed_id, d.account_id AS payer,
       d.account AS payee, d.amount, d.posted_at AS debited_at, c.posted_at AS credited_at
FROM (SELECT * FROM new_bookings WHERE bank = 'OWN' AND type = 'DEBIT') d
LEFT JOIN (SELECT * FROM new_bookings WHERE bank = 'OWN' AND type = 'PRIJEM') c
    ON c.account_id = d.account AND c.account = d.account_id AND c.amount = d.amount
   AND c.posted_at BETWEEN d.posted_at AND d.posted_at + INTERVAL 60 MINUTE
