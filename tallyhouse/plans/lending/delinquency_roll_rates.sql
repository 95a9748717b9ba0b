WITH dues AS (
    SELECT account_id, CAST(CAST(payments AS VARCHAR) AS DECIMAL(18, 2)) AS instalment,
           CAST(date_trunc('month', day) + to_months(CAST(unnest(range(1, duration + 1)) AS INT))
                AS DATE) AS due_in
    FROM (SELECT DISTINCT * FROM bank_loans) JOIN calendar USING (date)
    WHERE account_id IS NOT NULL AND instalment > 0 AND duration > 0
), months AS (
    SELECT account_id,
           CAST(unnest(generate_series(min(due_in), DATE '2023-12-01', INTERVAL 1 MONTH)) AS DATE)
               AS month_start
    FROM dues GROUP BY account_id
), owed AS (
    SELECT account_id, month_start, sum(due) AS due_so_far, arg_max(due, due_in) AS latest_due,
           max(due_in) = month_start AS is_running
    FROM months
    JOIN (SELECT account_id, due_in, sum(instalment) AS due FROM dues GROUP BY ALL) USING (account_id)
    WHERE due_in <= month_start
    GROUP BY account_id, month_start
), standings AS (
    SELECT o.account_id, o.month_start, is_running, due_so_far - coalesce(sum(money), 0) AS arrears,
           CASE WHEN arrears >= 3 * latest_due THEN 3 WHEN arrears >= 2 * latest_due THEN 2
                WHEN arrears >= latest_due THEN 1 ELSE 0 END AS behind
    FROM owed o
    LEFT JOIN (SELECT DISTINCT * FROM ledger WHERE type = 'DEBIT' AND k_symbol = 'LOAN') t
        ON t.account_id = o.account_id AND t.month_start <= o.month_start
    GROUP BY o.account_id, o.month_start, is_running, due_so_far, latest_due
), moves AS (
    SELECT later.month_start, coalesce(earlier.behind, 0) AS behind_before, later.behind
    FROM standings later
    LEFT JOIN standings earlier ON earlier.account_id = later.account_id
        AND earlier.month_start + INTERVAL 1 MONTH = later.month_start
    WHERE later.is_running OR earlier.arrears > 0
)
SELECT month_start, behind_before, behind, count(*) AS accounts,
       count(*) / sum(count(*)) OVER (PARTITION BY month_start, behind_before) AS roll_rate
FROM moves
GROUP BY month_start, behind_before, behind
