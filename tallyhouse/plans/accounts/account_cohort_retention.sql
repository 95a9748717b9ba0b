WITH cohorts AS (
    SELECT account_id, CAST(date_trunc('month', opened_on) AS DATE) AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM homes
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month_start) AS INT) AS months_since,
       cohort_size, count(DISTINCT account_id) AS active_accounts,
       active_accounts / cohort_size AS retention
FROM cohorts JOIN ledger USING (account_id)
WHERE month_start >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
