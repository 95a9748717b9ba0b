WITH refreshed AS (
    SELECT district_id, count(*) AS loans, avg(amount) AS average_amount
    FROM bank_loans LEFT JOIN updated_accounts USING (account_id)
    GROUP BY district_id
)
SELECT coalesce(o.district_id, n.district_id) AS district_id,
       coalesce(o.loans, 0) AS old_loans, o.average_amount AS old_average,
       coalesce(n.loans, 0) AS new_loans, n.average_amount AS new_average
FROM district_loans o FULL JOIN refreshed n ON o.district_id IS NOT DISTINCT FROM n.district_id
