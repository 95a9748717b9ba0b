WITH uses AS (
    SELECT account_id, max(day) AS last_used_on
    FROM ledger
    WHERE day <= DATE '2023-12-31' AND coalesce(k_symbol, '') NOT IN ('FEE', 'INTEREST')
    GROUP BY ALL
)
SELECT account_id, last_used_on,
       CAST(DATE '2023-12-31' - coalesce(last_used_on, opened_on) AS INT) AS idle_days
FROM homes LEFT JOIN uses USING (account_id)
WHERE idle_days IS NULL OR idle_days >= 180
