SELECT CAST(date_trunc('quarter', day) AS DATE) AS quarter_start, duration, count(*) AS loans,
       count(*) FILTER (status IN ('B', 'D')) AS bad_loans, bad_loans / loans AS default_rate,
       coalesce(sum(amount) FILTER (status IN ('B', 'D')), 0) / nullif(sum(amount), 0)
           AS amount_default_rate
FROM (SELECT DISTINCT * FROM bank_loans) JOIN calendar USING (date)
WHERE status IN ('A', 'B', 'C', 'D')
GROUP BY quarter_start, duration
