WITH smallest AS (
    SELECT district_id, CAST(min(COLUMNS(* EXCLUDE (district_id, a2, a3))) AS DOUBLE)
    FROM bank_districts GROUP BY district_id
), paired AS (
    SELECT indicator, figure, average_amount
    FROM (UNPIVOT smallest ON COLUMNS(* EXCLUDE district_id) INTO NAME indicator VALUE figure)
    JOIN district_loans USING (district_id)
    WHERE average_amount IS NOT NULL
)
SELECT indicator, count(figure) AS districts,
       CASE WHEN min(figure) < max(figure) AND min(average_amount) < max(average_amount)
            THEN corr(figure, average_amount) END AS correlation
FROM (SELECT 'a' || number AS indicator FROM range(4, 17) numbers(number))
LEFT JOIN paired USING (indicator)
GROUP BY indicator
