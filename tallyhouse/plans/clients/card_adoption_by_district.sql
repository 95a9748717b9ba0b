SELECT district_id, count(DISTINCT account_id) AS accounts,
       count(DISTINCT account_id) FILTER (c.disp_id IS NOT NULL) AS with_card,
       count(DISTINCT account_id) FILTER (c.type = 'BASIC') AS with_basic,
       count(DISTINCT account_id) FILTER (c.type = 'YOUTH') AS with_youth,
       count(DISTINCT account_id) FILTER (c.type = 'PREMIUM') AS with_premium,
       with_card / accounts AS adoption
FROM homes
LEFT JOIN bank_dispositions d USING (account_id)
LEFT JOIN bank_cards c ON c.disp_id = d.disp_id
GROUP BY district_id
