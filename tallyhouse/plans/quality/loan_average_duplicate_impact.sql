WITH deduplicated AS (
    SELECT district_id, count(*) AS loans, avg(amount) AS average_amount
    FROM (SELECT DISTINCT * FROM bank_loans) LEFT JOIN homes USING (account_id)
    GROUP BY district_id
)
SELECT coalesce(r.district_id, d.district_id) AS district_id,
       coalesce(r.loans, 0) AS reported_loans, r.average_amount AS reported_average,
       coalesce(d.loans, 0) AS deduplicated_loans, d.average_amount AS deduplicated_average
FROM district_loans r FULL JOIN deduplicated d ON r.district_id IS NOT DISTINCT FROM d.district_id
