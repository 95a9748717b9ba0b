SELECT account_id, balance, trans_id, posted_at, count(*) OVER account AS bookings,
       min(balance) OVER account AS lowest_balance
FROM new_bookings JOIN homes USING (account_id)
WHERE balance IS NOT NULL
WINDOW account AS (PARTITION BY account_id)
QUALIFY row_number() OVER (account ORDER BY posted_at DESC, feed_id DESC) = 1
