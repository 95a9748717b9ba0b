WITH shares AS (
    SELECT client_id,
           CAST(100 * CAST(CAST(balance AS VARCHAR) AS DECIMAL(18, 2)) AS BIGINT)
               // count(*) OVER (PARTITION BY account_id) AS cents
    FROM (SELECT account_id, arg_max(balance, day) AS balance
          FROM closings WHERE day <= DATE '2023-12-31' GROUP BY account_id)
    JOIN (SELECT DISTINCT client_id, account_id FROM bank_dispositions
          WHERE type = 'OWNER' AND client_id IS NOT NULL) USING (account_id)
    WHERE balance > 0
)
SELECT client_id, count(*) AS accounts, sum(cents) / 100 AS deposits,
       least(sum(cents), 10000000) / 100 AS covered,
       greatest(sum(cents) - 10000000, 0) / 100 AS uncovered
FROM shares
GROUP BY client_id
