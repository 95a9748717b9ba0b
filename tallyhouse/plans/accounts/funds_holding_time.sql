WITH RECURSIVE days AS (
    SELECT account_id, day, month_start,
           row_number() OVER (PARTITION BY account_id ORDER BY day) AS number,
           coalesce(sum(money) FILTER (type = 'PRIJEM'), 0) AS credit,
           sum(money) FILTER (type = 'DEBIT') AS debit
    FROM cleaned
    WHERE type IN ('PRIJEM', 'DEBIT') AND amount > 0 AND day IS NOT NULL
    GROUP BY account_id, day, month_start
), walk(account_id, number, credited, spent_before, spent) AS (
    SELECT account_id, 0, credit - credit, credit - credit, credit - credit
    FROM days WHERE number = 1
    UNION ALL
    SELECT w.account_id, d.number, credited + credit, spent,
           least(spent + coalesce(debit, 0), credited + credit)
    FROM walk w JOIN days d ON d.account_id = w.account_id AND d.number = w.number + 1
), walked AS (
    SELECT * FROM days JOIN walk USING (account_id, number)
), uses AS (
    SELECT o.account_id, o.month_start, o.day - i.day AS held,
           least(o.spent, i.credited) - greatest(o.spent_before, i.credited - i.credit) AS used
    FROM walked o JOIN walked i USING (account_id)
    WHERE used > 0
)
SELECT account_id, month_start, CAST(coalesce(sum(used), 0) AS DOUBLE) AS funded,
       CAST(debits - coalesce(sum(used), 0) AS DOUBLE) AS unfunded,
       CAST(coalesce(sum(used) FILTER (held <= 2), 0) AS DOUBLE) AS passed_through,
       sum(used * held) / sum(used) AS mean_days_held
FROM (SELECT account_id, month_start, sum(debit) AS debits FROM days GROUP BY ALL)
LEFT JOIN uses USING (account_id, month_start)
WHERE debits IS NOT NULL
GROUP BY account_id, month_start, debits
