SELECT ['district', 'region', NULL, 'bank'][grouping(region_name, district_id) + 1] AS grain,
       region_name, district_id, count(*) AS loans, coalesce(sum(amount), 0) AS total_amount,
       avg(amount) AS average_amount,
       count(*) FILTER (status IN ('B', 'D')) / nullif(count(*), 0) AS bad_share
FROM bank_loans
LEFT JOIN homes USING (account_id)
LEFT JOIN (SELECT district_id, min(a3) AS region_name FROM bank_districts GROUP BY ALL)
    USING (district_id)
GROUP BY ROLLUP (region_name, district_id)
