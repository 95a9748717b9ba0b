SELECT red.account_id, min(red.day) AS started_on, black.day AS ended_on,
       CAST(black.day - min(red.day) AS INT) AS length_days, min(red.balance) AS lowest_balance
FROM (SELECT * FROM closings WHERE balance < 0) red
ASOF LEFT JOIN (SELECT * FROM closings WHERE balance >= 0) black
    ON red.account_id = black.account_id AND red.day < black.day
GROUP BY red.account_id, black.day
