WITH placed AS (
    SELECT d.account_id, day,
           CASE WHEN update_id IS NULL THEN h.district_id ELSE u.district_id END AS district_id
    FROM (SELECT DISTINCT account_id, day FROM cleaned) d
    JOIN homes h USING (account_id)
    LEFT JOIN bank_account_updates u
        ON u.account_id = d.account_id AND change_kind <> 'D' AND epoch_us(changed_at) <= epoch_us(day)
    QUALIFY row_number() OVER (
        PARTITION BY d.account_id, day ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT district_id, month_start, count(*) AS bookings,
       CAST(coalesce(sum(money) FILTER (type = 'PRIJEM'), 0) AS DOUBLE) AS credits,
       CAST(coalesce(sum(money) FILTER (type = 'DEBIT'), 0) AS DOUBLE) AS debits
FROM cleaned JOIN placed USING (account_id, day)
GROUP BY ALL
