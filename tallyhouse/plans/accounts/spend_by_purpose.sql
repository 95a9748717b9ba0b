SELECT account_id, CAST(year(day) AS INT) AS booking_year,
       CAST(coalesce(sum(money) FILTER (k_symbol = 'RENT'), 0) AS DOUBLE) AS rent,
       CAST(coalesce(sum(money) FILTER (k_symbol = 'UTILITY'), 0) AS DOUBLE) AS utility,
       CAST(coalesce(sum(money) FILTER (k_symbol = 'INSURANCE'), 0) AS DOUBLE) AS insurance,
       CAST(coalesce(sum(money) FILTER (k_symbol = 'MEDIA'), 0) AS DOUBLE) AS media,
       CAST(coalesce(sum(money) FILTER (k_symbol = 'GOODS'), 0) AS DOUBLE) AS goods,
       CAST(coalesce(sum(money) FILTER (k_symbol = 'TRAVEL'), 0) AS DOUBLE) AS travel,
       CAST(coalesce(sum(money) FILTER (k_symbol = 'LOAN'), 0) AS DOUBLE) AS loan,
       CAST(coalesce(sum(money) FILTER (k_symbol = 'FEE'), 0) AS DOUBLE) AS fee,
       CAST(coalesce(sum(money) FILTER (k_symbol IS NULL OR trim(k_symbol, ' ') = ''), 0) AS DOUBLE)
           AS unlabelled,
       CAST(coalesce(sum(money) FILTER (trim(k_symbol, ' ') <> '' AND k_symbol NOT IN (
           'RENT', 'UTILITY', 'INSURANCE', 'MEDIA', 'GOODS', 'TRAVEL', 'LOAN', 'FEE')), 0) AS DOUBLE)
           AS other_purpose
FROM cleaned
WHERE type = 'DEBIT' AND day IS NOT NULL
GROUP BY ALL
